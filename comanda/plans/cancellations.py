"""What cancelled orders cost, and why they were cancelled, from the order event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import fee_select_sql, money_sql, order_timestamp_sql
from comanda.functions.fees import DEFAULT_RATES, FeeRates
from comanda.functions.parsing import SUM_TYPE, is_cancelled, order_timestamp, period
from comanda.operators.orders import distinct_orders, with_fees, with_times, with_vendor
from comanda.plans.receipts import FIRST_RECEIPTS_SQL, RECEIVED

CANCELLED = "cancelada"


def order_histories(events: DataFrame) -> DataFrame:
    """Per order id: ``received_at``, its first cancellation's ``reason`` and ``cancelled_at``, and whether it was ``warned``.

    The first cancellation is the one with the least event id. A warning is any event besides receipt
    and cancellation. The log is read and shuffled once.
    """
    kind = F.lower(F.trim("evento"))
    first = F.min(F.when(kind == CANCELLED, F.struct("id", "detalle", "registrado_en")))
    found = events.groupBy("id_orden").agg(
        F.min(F.when(kind == RECEIVED, order_timestamp("registrado_en"))).alias("received_at"),
        first.alias("first"), F.coalesce(F.bool_or(~kind.isin(RECEIVED, CANCELLED)), F.lit(False)).alias("warned"))
    reason = F.lower(F.trim("first.detalle"))
    return found.select("id_orden", "received_at", F.when(reason != "", reason).alias("reason"),
                        order_timestamp("first.registrado_en").alias("cancelled_at"), "warned")


def cancellation_losses(orders: DataFrame, events: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Per vendor, month and reason: cancelled orders, the gross and vendor net lost, and how long they had been open.

    Each order counts once, however many events it has; exact repeats count once. Orders without a
    logged reason share a null one. ``mean_minutes`` runs from receipt to cancellation, over orders
    that have both times in that order.
    """
    lost = distinct_orders(orders.where(is_cancelled("orden_completada")), "cafeteria", "fecha_creacion", "monto", "tasa")
    lost = with_fees(with_vendor(with_times(lost)), rates).where(F.col("created_date").isNotNull())
    lost = lost.select("id_orden", "vendor", period("created_date").alias("period"), "monto_value", "vendor_net")
    minutes = F.timestamp_diff("MICROSECOND", "received_at", "cancelled_at") / F.lit(60_000_000.0)

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)

    return lost.join(order_histories(events), "id_orden", "left").groupBy("vendor", "period", "reason").agg(
        F.count(F.lit(1)).alias("orders"), total("monto_value").alias("lost_gross"), total("vendor_net").alias("lost_vendor_net"),
        F.count_if("warned").alias("warned"), F.avg(F.when(minutes >= 0, minutes)).alias("mean_minutes"))


CANCELLATION_LOSSES_SQL = f"""
WITH o AS (
  SELECT id_orden, cafeteria AS vendor, strftime(created_at, '%Y-%m') AS period, m, {fee_select_sql()}
  FROM (SELECT *, {money_sql('monto')} AS m, {money_sql('tasa')} AS t, {order_timestamp_sql('fecha_creacion')} AS created_at
        FROM (SELECT DISTINCT * FROM ordenes) WHERE lower(trim(orden_completada)) = '{CANCELLED}')
  WHERE cafeteria IS NOT NULL AND created_at IS NOT NULL
),
c AS (
  SELECT id_orden, nullif(lower(trim(detalle)), '') AS reason, {order_timestamp_sql('registrado_en')} AS cancelled_at
  FROM eventos_orden WHERE lower(trim(evento)) = '{CANCELLED}'
  QUALIFY row_number() OVER (PARTITION BY id_orden ORDER BY id) = 1
),
w AS (SELECT DISTINCT id_orden, true AS warned FROM eventos_orden WHERE lower(trim(evento)) NOT IN ('{RECEIVED}', '{CANCELLED}'))
SELECT vendor, period, reason, count(*) AS orders, CAST(COALESCE(sum(m), 0) AS DECIMAL(28,3)) AS lost_gross,
       CAST(COALESCE(sum(vendor_net), 0) AS DECIMAL(28,3)) AS lost_vendor_net, count(*) FILTER (WHERE warned) AS warned,
       avg((epoch_us(cancelled_at) - epoch_us(received_at)) / 60000000.0::DOUBLE) FILTER (WHERE cancelled_at >= received_at) AS mean_minutes
FROM o LEFT JOIN c USING (id_orden) LEFT JOIN w USING (id_orden) LEFT JOIN ({FIRST_RECEIPTS_SQL}) USING (id_orden)
GROUP BY 1, 2, 3
"""

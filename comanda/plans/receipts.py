"""When orders reached the platform: late arrivals, and what their vendors are still owed.

An order is created on the customer's device and reaches the platform later, usually within
minutes but up to weeks after. The event log tells when. Orders and events both grow with
the business and meet in one shuffle on the order id; payouts are a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL, order_timestamp_sql
from comanda.functions.fees import DEFAULT_RATES, FeeRates
from comanda.functions.parsing import SUM_TYPE, day_first_date, order_timestamp, period
from comanda.operators.lookups import sized_for_broadcast
from comanda.operators.orders import distinct_orders, with_times
from comanda.operators.ranks import greatest_before
from comanda.plans.settlement import settlement_rows

RECEIVED = "recibida"
PAID = "pagado"
LATE_AFTER = "24 hours"


def first_receipts(events: DataFrame) -> DataFrame:
    """Per order id: ``received_at``, the earliest readable time at which the order was logged as received."""
    received = events.where(F.lower(F.trim("evento")) == RECEIVED)
    return received.groupBy("id_orden").agg(F.min(order_timestamp("registrado_en")).alias("received_at"))


def payout_dates(payouts: DataFrame) -> DataFrame:
    """Per ``period`` and ``vendor``: ``payout_date``, the latest readable date of a payout that went through.

    Refused and planned payouts give none. A date is written ``yyyy-MM-dd`` or ``dd/MM/yyyy``.
    """
    iso = F.when(F.col("fecha_pago").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("fecha_pago")).try_cast("date")
    local = F.when(F.col("fecha_pago").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), day_first_date("fecha_pago"))
    paid = payouts.where(F.lower(F.trim("estado")) == PAID)
    dates = paid.groupBy(F.col("periodo").alias("period"), F.col("cafeteria").alias("vendor")).agg(
        F.max(F.coalesce(iso, local)).alias("payout_date"))
    return dates.where(F.col("payout_date").isNotNull())


def late_order_report(orders: DataFrame, events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per vendor and month of creation: orders, and those that reached the platform late.

    An order is late when one created over 24 hours after it, by any customer at any vendor,
    had already been received. ``unplaced`` counts orders without a receipt, which are never late
    and make no other late; ``max_lag_minutes`` is the longest delay among the late ones. All
    orders count, whatever their status, exact repeats once. Those without a vendor get no row
    but can make others late.
    """
    placed = with_times(distinct_orders(orders, "cafeteria", "fecha_creacion")).join(first_receipts(events), "id_orden", "left")
    both = F.col("created_at").isNotNull() & F.col("received_at").isNotNull()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    placed = placed.select(
        F.col("cafeteria").alias("vendor"), "created_at", "received_at", "created_date",
        F.when(both, F.timestamp_diff("MICROSECOND", epoch, "received_at")).alias("received_us"))
    seen = greatest_before(placed, "received_us", "created_at", "newest", partitions)
    late = F.col("created_at") < F.col("newest") - F.expr(f"INTERVAL {LATE_AFTER}")
    lag = F.timestamp_diff("MICROSECOND", "created_at", "newest") / F.lit(60_000_000.0)
    counted = seen.where(F.col("vendor").isNotNull() & F.col("created_date").isNotNull())
    return counted.groupBy("vendor", period("created_date").alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
        F.count_if(F.col("received_at").isNull()).alias("unplaced"), F.max(F.when(late, lag)).alias("max_lag_minutes"))


def settlement_outstanding(orders: DataFrame, events: DataFrame, payouts: DataFrame,
                           rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Per month and vendor: what the payout covered, and what is still owed.

    A month's payout covers the orders received by its day; an order without a receipt counts as
    covered. Orders received later, and all orders of a month without a payout, are outstanding.
    Both sums together are the vendor's net in the settlement history.
    """
    rows = settlement_rows(orders, rates).where(F.col("created_date").isNotNull())
    rows = rows.select("id_orden", "vendor", period("created_date").alias("period"), "vendor_net")
    rows = rows.join(first_receipts(events), "id_orden", "left").join(
        sized_for_broadcast(payout_dates(payouts)), ["period", "vendor"], "left")
    on_time = F.col("received_at").isNull() | (F.to_date("received_at") <= F.col("payout_date"))
    settled = F.col("payout_date").isNotNull() & on_time

    def net(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("vendor_net"))), F.lit(0)).cast(SUM_TYPE)

    return rows.groupBy("period", "vendor").agg(
        F.max("payout_date").alias("payout_date"),
        F.count_if(settled).alias("settled_orders"), net(settled).alias("settled_net"),
        F.count_if(~settled).alias("outstanding_orders"), net(~settled).alias("outstanding_net"))


# DuckDB restatements of the reports above.
FIRST_RECEIPTS_SQL = f"""
SELECT id_orden, min({order_timestamp_sql('registrado_en')}) AS received_at
FROM eventos_orden WHERE lower(trim(evento)) = '{RECEIVED}' GROUP BY 1
"""

PAYOUT_DATES_SQL = f"""
SELECT periodo AS period, cafeteria AS vendor, max(COALESCE(
    CASE WHEN regexp_full_match(fecha_pago, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(fecha_pago AS DATE) END,
    CASE WHEN regexp_full_match(fecha_pago, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(fecha_pago, '%d/%m/%Y') AS DATE) END)) AS payout_date
FROM pagos WHERE lower(trim(estado)) = '{PAID}' GROUP BY 1, 2
"""

LATE_ORDER_REPORT_SQL = f"""
WITH o AS (
  SELECT cafeteria, {order_timestamp_sql('fecha_creacion')} AS created_at, received_at
  FROM (SELECT DISTINCT * FROM ordenes) LEFT JOIN ({FIRST_RECEIPTS_SQL}) USING (id_orden)
),
seen AS (
  SELECT received_at, max(max(created_at)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM o WHERE received_at IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
),
marked AS (
  SELECT o.*, newest, COALESCE(newest > created_at + INTERVAL 24 HOUR, false) AS late
  FROM o LEFT JOIN seen ON o.received_at = seen.received_at
)
SELECT cafeteria AS vendor, strftime(created_at, '%Y-%m') AS period, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE received_at IS NULL) AS unplaced,
       max(epoch_us(newest) - epoch_us(created_at)) FILTER (WHERE late) / 60000000.0::DOUBLE AS max_lag_minutes
FROM marked WHERE cafeteria IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

SETTLEMENT_OUTSTANDING_SQL = f"""
WITH o AS (
  SELECT strftime(created_date, '%Y-%m') AS period, cafeteria AS vendor, vendor_net, payout_date,
         payout_date IS NOT NULL AND (received_at IS NULL OR CAST(received_at AS DATE) <= payout_date) AS settled
  FROM ({COMPLETED_ORDERS_TYPED_SQL}) c LEFT JOIN ({FIRST_RECEIPTS_SQL}) USING (id_orden)
  LEFT JOIN ({PAYOUT_DATES_SQL}) p ON p.period = strftime(created_date, '%Y-%m') AND p.vendor = cafeteria
  WHERE cafeteria IS NOT NULL AND created_date IS NOT NULL
)
SELECT period, vendor, max(payout_date) AS payout_date,
       count(*) FILTER (WHERE settled) AS settled_orders,
       CAST(COALESCE(sum(vendor_net) FILTER (WHERE settled), 0) AS DECIMAL(28,3)) AS settled_net,
       count(*) FILTER (WHERE NOT settled) AS outstanding_orders,
       CAST(COALESCE(sum(vendor_net) FILTER (WHERE NOT settled), 0) AS DECIMAL(28,3)) AS outstanding_net
FROM o GROUP BY 1, 2
"""

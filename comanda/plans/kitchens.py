"""How busy each vendor's kitchen was: orders open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL, order_timestamp_sql
from comanda.operators.orders import completed_distinct, with_times, with_vendor
from comanda.operators.ranks import running_total


def kitchen_load_by_day(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per vendor and day: orders created, the most that were open at once, and when that was first so.

    An order is open from its creation up to its completion, over midnight too. The load is
    taken whenever an order is created, with all orders created at that moment. Orders that lack
    a time, or don't finish after they start, are left out.
    """
    rows = with_vendor(with_times(completed_distinct(orders, "cafeteria", "fecha_creacion", "fecha_terminacion")))
    rows = rows.where(F.col("completed_at") > F.col("created_at"))
    # An order opens at one moment and closes at another; moments of a vendor are summed before they are ordered.
    opened = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("created"))
    closed = F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("created"))
    moments = rows.select("vendor", F.inline(F.array(opened, closed))).groupBy("vendor", "at").agg(
        F.sum("change").alias("change"), F.sum("created").alias("created"))
    loads = running_total(moments, "vendor", "at", "change", "load", partitions).where("created > 0")
    busiest = F.min(F.struct((-F.col("load")).alias("less"), "at"))
    return loads.groupBy("vendor", F.to_date("at").alias("day")).agg(
        F.sum("created").alias("orders"), F.max("load").alias("peak"), busiest["at"].alias("peak_at"))


KITCHEN_LOAD_BY_DAY_SQL = f"""
WITH o AS (
  SELECT cafeteria AS vendor, created_at, {order_timestamp_sql('fecha_terminacion')} AS completed_at
  FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE cafeteria IS NOT NULL
),
e AS (
  SELECT vendor, created_at AS moment, 1 AS change FROM o WHERE completed_at > created_at
  UNION ALL SELECT vendor, completed_at, -1 FROM o WHERE completed_at > created_at
),
l AS (SELECT *, sum(change) OVER (PARTITION BY vendor ORDER BY moment RANGE UNBOUNDED PRECEDING) AS load FROM e),
d AS (SELECT *, CAST(moment AS DATE) AS day, max(load) OVER (PARTITION BY vendor, CAST(moment AS DATE)) AS peak FROM l WHERE change = 1)
SELECT vendor, day, count(*) AS orders, CAST(max(peak) AS BIGINT) AS peak, min(moment) FILTER (WHERE load = peak) AS peak_at
FROM d GROUP BY 1, 2
"""

"""The operational reports over completed orders and their line items.

Each report is one grouped aggregate (partial aggregation before the shuffle, so
a hot vendor, customer or product costs one row per task) or a bounded top-k
(``TakeOrderedAndProject``: each task keeps its own k best, no global sort).
Grouping keys are compared exactly as written; null keys are dropped and a sum
of only nulls is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL, COMPLETED_SQL, order_timestamp_sql
from comanda.functions.parsing import SUM_TYPE, day_label, pickup_time, takeaway_label
from comanda.operators.orders import (
    completed, completed_distinct, distinct_orders, in_month, in_previous_month, with_amounts, with_times,
)
from comanda.plans.orders import ORDER_LINES_SQL, ORDER_TIMESTAMPS_SQL
from comanda.operators.ranks import shuffle_partitions
from comanda.sources.sinks import materialize


def _sum0(c: str | Column, type_: str = SUM_TYPE) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_)


def daily_orders(orders: DataFrame) -> DataFrame:
    """Completed orders per calendar day, with the day shown as ``dd/MM/yyyy``."""
    days = with_times(completed_distinct(orders, "fecha_creacion")).where(F.col("created_date").isNotNull())
    counts = days.groupBy("created_date").agg(F.count(F.lit(1)).alias("orders"))
    return counts.select("created_date", day_label("created_date").alias("day_label"), "orders").orderBy("created_date")


def status_counts(orders: DataFrame, only_completed: bool = True) -> DataFrame:
    """How often each status spelling occurs (exact repeats once), ascending by count."""
    rows = completed(orders) if only_completed else orders
    counts = (
        distinct_orders(rows, "orden_completada").where(F.col("orden_completada").isNotNull())
        .groupBy("orden_completada").agg(F.count(F.lit(1)).alias("orders"))
    )
    return counts.orderBy("orders", "orden_completada")


def daily_product_quantity(lines: DataFrame) -> DataFrame:
    """Units per day and product over line items with a creation date."""
    return (
        lines.where(F.col("created_date").isNotNull())
        .groupBy("created_date", "producto").agg(_sum0("cantidad", "bigint").alias("units"))
        .orderBy("created_date", "producto")
    )


def last_month_product_quantity(lines: DataFrame, as_of) -> DataFrame:
    """Units per product over the calendar month before ``as_of``'s, ascending by units."""
    return (
        lines.where(in_previous_month("created_date", as_of))
        .groupBy("producto").agg(_sum0("cantidad", "bigint").alias("units"))
        .orderBy("units", "producto")
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer name as written: completed orders (non-null ids) and gross spent."""
    rows = with_amounts(completed_distinct(orders, "nombre_cliente", "monto", "tasa")).where(F.col("nombre_cliente").isNotNull())
    return (
        rows.groupBy("nombre_cliente")
        .agg(F.count("id_orden").alias("orders"), _sum0("monto_value").alias("gross"))
        .orderBy(F.desc("orders"), "nombre_cliente")
    )


def product_popularity(lines: DataFrame) -> DataFrame:
    """Per product: units sold and summed line totals, most units first."""
    return (
        lines.groupBy("producto")
        .agg(_sum0("cantidad", "bigint").alias("units"), _sum0("precio_total").alias("sales"))
        .orderBy(F.desc("units"), "producto")
    )


def status_by_receipt(orders: DataFrame) -> DataFrame:
    """Completed orders per (status spelling, payment receipt value); nulls in either dropped."""
    rows = completed_distinct(orders, "orden_completada", "comprobante_pago").where(
        F.col("orden_completada").isNotNull() & F.col("comprobante_pago").isNotNull()
    )
    return rows.groupBy("orden_completada", "comprobante_pago").agg(F.count(F.lit(1)).alias("orders"))


def institution_revenue(orders: DataFrame) -> DataFrame:
    """Per institution as written: gross of completed orders and their count, largest gross first."""
    rows = with_amounts(completed_distinct(orders, "institucion", "monto", "tasa")).where(F.col("institucion").isNotNull())
    return (
        rows.groupBy("institucion")
        .agg(_sum0("monto_value").alias("gross"), F.count("id_orden").alias("orders"))
        .orderBy(F.desc("gross"), "institucion")
    )


def takeaway_split(orders: DataFrame) -> DataFrame:
    """Completed orders per takeaway flag, labelled, with each flag's share of the total.

    The share divides by a total taken over the (at most two) aggregated rows.
    """
    counts = (
        completed_distinct(orders, "para_llevar").where(F.col("para_llevar").isNotNull())
        .groupBy("para_llevar").agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "para_llevar", takeaway_label("para_llevar").alias("label"), "orders",
        (F.col("orders") * 100.0 / total).cast("double").alias("percent"),
    )


def peak_hours(orders: DataFrame, as_of) -> DataFrame:
    """Completed orders per hour of creation in ``as_of``'s calendar month; empty hours absent."""
    rows = with_times(completed_distinct(orders, "fecha_creacion")).where(in_month("created_date", as_of))
    return (
        rows.groupBy(F.col("created_hour").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("hour")
    )


def period_audit(orders: DataFrame, as_of) -> DataFrame:
    """Completed orders before and inside the month filter, and the first and last day kept."""
    rows = with_times(completed_distinct(orders, "fecha_creacion"))
    kept = in_month("created_date", as_of)
    return rows.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(kept).alias("kept"),
        F.min(F.when(kept, F.col("created_date"))).alias("first_date"),
        F.max(F.when(kept, F.col("created_date"))).alias("last_date"),
    )


def top_k(report: DataFrame, by: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows greatest by ``by``, ties by ``key`` ascending, with their 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once; the rank is
    numbered over those k rows only.
    """
    best = report.orderBy(F.desc(by), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc(key))).cast("int")
    return best.select(rank.alias("rank"), *report.columns)


def newest_first_ranking(orders: DataFrame) -> DataFrame:
    """Every order row by creation time, then pickup time, newest first (nulls last), ids ascending.

    The sort is a distributed range-partitioned sort. The 1-based ``position`` is
    each row's place within its sorted partition plus the number of rows in the
    partitions before it: per-partition counts are one row per partition, so no
    task ever sees more than its own partition.
    """
    rows = with_times(orders).select("id_orden", "created_at", pickup_time("hora_recogida").alias("pickup_time"))
    order = [F.desc_nulls_last("created_at"), F.desc_nulls_last("pickup_time"), F.asc_nulls_last("id_orden")]
    return with_global_position(rows, order)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Sorts ``df`` and adds a consecutive 1-based ``name`` column, without one-task windows.

    The rows are range-partitioned on the sort keys (a fixed partition count, so
    adaptive execution keeps the partitions as they are) and sorted inside each
    partition; a row's position is its place in its partition plus the rows of
    all earlier partitions, from a table of one count per partition (broadcast,
    bounded by the partition count). Counting and numbering read the same range
    shuffle (Spark reuses an exchange that appears twice in a plan); where
    exchange reuse is turned off, the numbered rows are stored once in shared
    storage and both read that copy.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    inside = ranged.sortWithinPartitions(*order).withColumn("_mono", F.monotonically_increasing_id())
    stored = spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "true"
    if stored:
        inside = materialize(inside, "sorted")
        ranged = inside
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    first_in_part = F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = inside.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_mono") - first_in_part + 1).cast("bigint")
    )
    numbered = numbered.select(name, *df.columns)
    return numbered.orderBy(name) if stored else numbered  # files may be read in another order


# DuckDB restatements. ``:as_of`` is a DATE literal.
_LINES = f"({ORDER_LINES_SQL})"

DAILY_ORDERS_SQL = f"""
SELECT created_date, strftime(created_date, '%d/%m/%Y') AS day_label, count(*) AS orders
FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE created_date IS NOT NULL GROUP BY created_date
"""

STATUS_COUNTS_SQL = f"""
SELECT orden_completada, count(*) AS orders
FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL}) WHERE orden_completada IS NOT NULL GROUP BY 1
"""

DAILY_PRODUCT_QUANTITY_SQL = f"""
SELECT created_date, producto, CAST(COALESCE(SUM(cantidad), 0) AS BIGINT) AS units
FROM {_LINES} WHERE created_date IS NOT NULL GROUP BY 1, 2
"""

LAST_MONTH_PRODUCT_QUANTITY_SQL = f"""
SELECT producto, CAST(COALESCE(SUM(cantidad), 0) AS BIGINT) AS units FROM {_LINES}
WHERE created_date >= CAST(date_trunc('month', :as_of) - INTERVAL 1 MONTH AS DATE)
  AND created_date < CAST(date_trunc('month', :as_of) AS DATE)
GROUP BY 1
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT nombre_cliente, count(id_orden) AS orders, CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross
FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE nombre_cliente IS NOT NULL GROUP BY 1
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT producto, CAST(COALESCE(SUM(cantidad), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(precio_total), 0) AS DECIMAL(28,3)) AS sales
FROM {_LINES} GROUP BY 1
"""

STATUS_BY_RECEIPT_SQL = f"""
SELECT orden_completada, comprobante_pago, count(*) AS orders
FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL})
WHERE orden_completada IS NOT NULL AND comprobante_pago IS NOT NULL GROUP BY 1, 2
"""

INSTITUTION_REVENUE_SQL = f"""
SELECT institucion, CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross, count(id_orden) AS orders
FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE institucion IS NOT NULL GROUP BY 1
"""

TAKEAWAY_SPLIT_SQL = f"""
SELECT para_llevar, CASE WHEN para_llevar THEN 'Para Llevar' ELSE 'En Sitio' END AS label, orders,
       CAST(orders * 100.0 / SUM(orders) OVER () AS DOUBLE) AS percent
FROM (SELECT para_llevar, count(*) AS orders FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL})
      WHERE para_llevar IS NOT NULL GROUP BY 1)
"""

PEAK_HOURS_SQL = f"""
SELECT CAST(hour(created_at) AS INT) AS hour, count(*) AS orders FROM ({COMPLETED_ORDERS_TYPED_SQL})
WHERE created_date >= CAST(date_trunc('month', :as_of) AS DATE)
  AND created_date < CAST(date_trunc('month', :as_of) + INTERVAL 1 MONTH AS DATE)
GROUP BY 1
"""

PERIOD_AUDIT_SQL = f"""
SELECT count(*) AS before, count(*) FILTER (WHERE kept) AS kept,
       min(created_date) FILTER (WHERE kept) AS first_date, max(created_date) FILTER (WHERE kept) AS last_date
FROM (SELECT *, COALESCE(created_date >= CAST(date_trunc('month', :as_of) AS DATE)
              AND created_date < CAST(date_trunc('month', :as_of) + INTERVAL 1 MONTH AS DATE), false) AS kept
      FROM ({COMPLETED_ORDERS_TYPED_SQL}))
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, nombre_cliente) AS INT) AS rank, *
FROM ({CUSTOMER_TOTALS_SQL}) ORDER BY orders DESC, nombre_cliente LIMIT 10
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, producto) AS INT) AS rank, *
FROM ({PRODUCT_POPULARITY_SQL}) ORDER BY units DESC, producto LIMIT 10
"""

TOP_INSTITUTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gross DESC, institucion) AS INT) AS rank, *
FROM ({INSTITUTION_REVENUE_SQL}) ORDER BY gross DESC, institucion LIMIT 10
"""

NEWEST_FIRST_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, pickup_time DESC NULLS LAST,
                                   id_orden ASC NULLS LAST) AS position,
       id_orden, created_at, pickup_time
FROM ({ORDER_TIMESTAMPS_SQL})
"""

"""Exports of completed orders: by month, by date range and by vendor, and their rewrites.

Exports are datasets partitioned by a key (one folder per month or vendor). The
rows are rebalanced on the key before writing and files are capped in rows, so
a vendor with a tenth or a third of all orders is written by many tasks as
several files instead of by one straggler. Every export is read back with an
explicit schema so keys keep their text (``07`` stays ``07``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.duckdb_sql import COMPLETED_SQL, order_timestamp_sql
from comanda.functions.parsing import period, safe_label, spanish_month_label
from comanda.operators.lookups import latest_per_key, sized_for_broadcast
from comanda.operators.orders import completed, distinct_orders, with_times
from comanda.functions.parsing import order_timestamp
from comanda.sources.schemas import ORDERS, ORDER_COLUMNS
from comanda.sources.sinks import path_overlaps, read_dataset, read_or_empty, write_dataset

# Largest number of rows in one output file.
MAX_ROWS_PER_FILE = 250_000

MONTHLY_EXPORT_SCHEMA = T.StructType(
    ORDERS.fields + [T.StructField("created_date", T.DateType()), T.StructField("mes", T.StringType()),
                     T.StructField("period", T.StringType())]
)
RANGE_EXPORT_SCHEMA = T.StructType(ORDERS.fields + [T.StructField("created_date", T.DateType())])
VENDOR_EXPORT_SCHEMA = T.StructType(
    [f for f in ORDERS.fields if f.name != "cafeteria"]
    + [T.StructField("label", T.StringType()), T.StructField("created_date", T.DateType()),
       T.StructField("cafeteria", T.StringType())]
)


def _completed_dated(orders: DataFrame) -> DataFrame:
    """Completed orders, exact repeats once, with their creation date."""
    rows = completed(orders).select(*ORDER_COLUMNS)
    return distinct_orders(rows).withColumn("created_date", F.to_date(order_timestamp("fecha_creacion")))


def monthly_export_rows(orders: DataFrame, since) -> DataFrame:
    """Completed orders created on or after ``since``, with ``period`` and the Spanish ``mes`` label."""
    rows = _completed_dated(orders).where(F.col("created_date") >= F.lit(since).cast("date"))
    return rows.withColumns({"period": period("created_date"), "mes": spanish_month_label("created_date")})


def write_by_month(orders: DataFrame, since, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Writes one partition per ``period``; writes nothing when no order passes. Returns the export read back."""
    spark = orders.sparkSession
    rows = monthly_export_rows(orders, since)
    probe = completed(orders).where(F.to_date(order_timestamp("fecha_creacion")) >= F.lit(since).cast("date"))
    if probe.isEmpty():
        return spark.createDataFrame([], MONTHLY_EXPORT_SCHEMA).select(*ORDER_COLUMNS, "created_date", "period", "mes")
    write_dataset(rows.hint("rebalance", "period"), path, partition_by=["period"],
                  max_records_per_file=max_rows_per_file)
    back = read_dataset(spark, path, MONTHLY_EXPORT_SCHEMA)
    return back.select(*ORDER_COLUMNS, "created_date", "period", "mes")


def range_export_rows(orders: DataFrame, start, end) -> DataFrame:
    """Completed orders created between ``start`` and ``end``, both whole days included."""
    start_c = F.lit(start).cast("date") if start is not None else None
    d = F.col("created_date")
    cond = d <= F.lit(end).cast("date") if start_c is None else d.between(start_c, F.lit(end).cast("date"))
    return _completed_dated(orders).where(cond)


def write_date_range(orders: DataFrame, start, end, path: str) -> DataFrame:
    """Writes the range as one table; when nothing passes nothing is written and no rows return."""
    spark = orders.sparkSession
    rows = range_export_rows(orders, start, end)
    probe_date = F.to_date(order_timestamp("fecha_creacion"))
    probe_cond = probe_date <= F.lit(end).cast("date")
    if start is not None:
        probe_cond = probe_cond & (probe_date >= F.lit(start).cast("date"))
    if completed(orders).where(probe_cond).isEmpty():
        return spark.createDataFrame([], RANGE_EXPORT_SCHEMA)
    write_dataset(rows, path)
    return read_dataset(spark, path, RANGE_EXPORT_SCHEMA)


def vendor_export_rows(orders: DataFrame, start, end) -> DataFrame:
    """Completed orders in the range with a vendor, plus ``label``: the id cleaned for display."""
    rows = range_export_rows(orders, start, end).where(F.col("cafeteria").isNotNull())
    return rows.withColumn("label", safe_label("cafeteria"))


def write_by_vendor(orders: DataFrame, start, end, path: str,
                    max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Writes one partition per raw vendor id, rebalanced and capped per file. Returns it read back.

    Adaptive execution splits a busy vendor's rows over several tasks. Nothing is
    written, and no rows return, when no order passes.
    """
    spark = orders.sparkSession
    rows = vendor_export_rows(orders, start, end)
    probe_date = F.to_date(order_timestamp("fecha_creacion"))
    probe = completed(orders).where(
        F.col("cafeteria").isNotNull() & probe_date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    if probe.isEmpty():
        return spark.createDataFrame([], VENDOR_EXPORT_SCHEMA).select(*ORDER_COLUMNS, "label", "created_date")
    write_dataset(rows.hint("rebalance", "cafeteria"), path, partition_by=["cafeteria"],
                  max_records_per_file=max_rows_per_file)
    return read_vendor_export(spark, path).select(*ORDER_COLUMNS, "label", "created_date")


def read_vendor_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads every part of a by-vendor export together with its key.

    Spark stores the partitions of an empty and of a missing key alike; the export
    holds no order without a vendor, so such a partition is that of vendor ``''``.
    """
    back = read_dataset(spark, path, VENDOR_EXPORT_SCHEMA)
    return back.withColumn("cafeteria", F.coalesce("cafeteria", F.lit("")))


def rewrite_relabel(export: DataFrame, vendors: DataFrame, since, source_path: str, target_path: str,
                    max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrites a by-vendor export without rows created before ``since`` (undated rows kept),
    relabelling its partitions from vendor id to vendor name, into ``target_path``.

    The key is read as an integer (``07`` is vendor 7) and looked up by integer id,
    the latest registration winning; keys that are not integers or match no vendor
    keep their text. The id stays in column ``cafeteria``. The target may not
    overlap the source, since the source is read lazily while the target is written.
    """
    if path_overlaps(export.sparkSession, source_path, target_path):
        raise ValueError(f"target {target_path!r} overlaps source {source_path!r}")
    names = latest_per_key(
        vendors, F.col("id").try_cast("bigint"), ["nombre"],
        [order_timestamp("fecha_registro"), F.col("fecha_registro"), F.col("nombre")],
    )
    names = sized_for_broadcast(names)
    kept = export.where(F.col("created_date").isNull() | (F.col("created_date") >= F.lit(since).cast("date")))
    keyed = kept.withColumn("_id", F.col("cafeteria").try_cast("bigint"))
    joined = keyed.join(names, keyed["_id"] == names["key"], "left")
    labelled = joined.withColumn("partition_name", F.coalesce(F.col("nombre"), F.col("cafeteria"))).drop(
        "_id", "key", "nombre"
    )
    write_dataset(labelled.hint("rebalance", "partition_name"), target_path, partition_by=["partition_name"],
                  max_records_per_file=max_rows_per_file)
    schema = T.StructType(
        [f for f in export.schema.fields] + [T.StructField("partition_name", T.StringType())]
    )
    back = read_or_empty(export.sparkSession, target_path, schema)
    return back.select(F.coalesce("partition_name", F.lit("")).alias("partition_name"),
                       "cafeteria", "id_orden", "created_date")


def column_width_profile(export_rows: DataFrame, key: str = "cafeteria") -> DataFrame:
    """Per export group and order column: display width, 2 plus the longer of heading and longest value.

    One aggregate over all columns per group, then an unpivot; value lengths count
    characters, nulls count 0.
    """
    cols = [c for c in ORDER_COLUMNS]
    widths = export_rows.groupBy(F.col(key).alias("_group")).agg(
        *[F.max(F.coalesce(F.length(F.col(c).cast("string")), F.lit(0))).alias(c) for c in cols]
    )
    long = widths.unpivot(["_group"], cols, "column_name", "longest")
    return long.select(
        F.col("_group").alias(key), "column_name",
        (F.greatest(F.length("column_name"), F.col("longest")) + 2).cast("int").alias("width"),
    )


# DuckDB restatements. ``:since``, ``:start`` and ``:end`` are DATE literals.
_DATED_SQL = f"""
SELECT *, CAST({order_timestamp_sql('fecha_creacion')} AS DATE) AS created_date
FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL})
"""

_MONTHS_SQL = "['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre']"

COMPLETED_ORDERS_MONTHLY_EXPORT_SQL = f"""
SELECT *, strftime(created_date, '%Y-%m') AS period,
       {_MONTHS_SQL}[month(created_date)] || ' ' || CAST(year(created_date) AS VARCHAR) AS mes
FROM ({_DATED_SQL}) WHERE created_date >= :since
"""

COMPLETED_ORDERS_RANGE_EXPORT_SQL = f"""
SELECT * FROM ({_DATED_SQL}) WHERE created_date BETWEEN :start AND :end
"""

COMPLETED_ORDERS_VENDOR_EXPORT_SQL = f"""
SELECT * EXCLUDE (created_date), left(regexp_replace(cafeteria, '[^\\p{{L}}\\p{{N}} _]', '', 'g'), 31) AS label,
       created_date
FROM ({_DATED_SQL}) WHERE created_date BETWEEN :start AND :end AND cafeteria IS NOT NULL
"""

COLUMN_WIDTH_PROFILE_SQL = f"""
WITH e AS ({COMPLETED_ORDERS_VENDOR_EXPORT_SQL}),
u AS (
  UNPIVOT (SELECT cafeteria AS grp, {", ".join(f"COALESCE(CAST({c} AS VARCHAR), '') AS {c}" for c in ORDER_COLUMNS)} FROM e)
  ON {", ".join(ORDER_COLUMNS)} INTO NAME column_name VALUE v
)
SELECT grp AS cafeteria, column_name, CAST(greatest(length(column_name), max(length(v))) + 2 AS INT) AS width
FROM u GROUP BY 1, 2
"""

# The by-vendor export without rows before ``:cutoff`` (undated rows kept), each row labelled
# with its vendor's latest name, looked up by the key read as an integer.
VENDOR_EXPORT_REWRITE_RELABEL_SQL = f"""
WITH e AS ({COMPLETED_ORDERS_VENDOR_EXPORT_SQL}),
names AS (
  SELECT TRY_CAST(id AS BIGINT) AS k, arg_max(nombre, (ts, fecha_registro, nombre)) AS nombre
  FROM (SELECT *, {order_timestamp_sql('fecha_registro')} AS ts FROM cafeterias)
  WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT COALESCE(names.nombre, e.cafeteria) AS partition_name, e.cafeteria, e.id_orden, e.created_date
FROM e LEFT JOIN names ON TRY_CAST(e.cafeteria AS BIGINT) = names.k
WHERE e.created_date IS NULL OR e.created_date >= :cutoff
"""

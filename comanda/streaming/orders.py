"""Continuous versions of the order reports, on Structured Streaming.

Orders are read as a file stream (new snapshot files are picked up in arrival
order) and every query keeps its progress and state in a checkpoint folder, so a
stopped query restarts where it left off without losing or doubling orders.

* What was read before is remembered in a ledger: the query's state, hashed over all
  tasks, kept on their disks and saved with the checkpoint once per batch. The settlement
  remembers a digest of each whole row, so only exact repeats are dropped; the clean
  order table remembers order ids. Neither has a watermark: no order comes too late, and
  a date typed far in the future moves nothing.
* Hourly counts close their windows behind a watermark 46 days behind the newest order.
  There repeated order ids are dropped within that span.
* Results reach storage through ``foreachBatch``, which writes micro-batch ``n``
  to its own folder ``batch_id=n`` and replaces it if the batch is replayed after
  a failure: each batch lands exactly once.
* Event time is the order's wall-clock creation time mapped onto an instant on
  the UTC time line, so hour windows align with written clock hours whatever the
  session time zone.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL
from comanda.functions.fees import FEE_COLUMNS, SETTLEMENT_MEASURES
from comanda.functions.parsing import SUM_TYPE, is_completed, money, order_timestamp, period
from comanda.operators.orders import with_fees
from comanda.sources.schemas import ORDERS
from comanda.sources.sinks import is_file, path_exists, read_or_empty

# Orders arrive at most 45 days after later-created ones; the watermark allows one day more.
LATENESS = "46 days"

# State that grows with all orders lies on the executors' disks, not in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw orders as a stream from a folder of snapshot files (or a single file)."""
    reader = spark.readStream.schema(ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        # The file source lists folders; a single file is matched by a one-file glob under its folder.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def wall_clock_instant(ts: Column) -> Column:
    """A wall-clock timestamp placed on the UTC time line, as an event-time instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts))


def instant_wall_clock(instant: Column) -> Column:
    """The inverse of :func:`wall_clock_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def with_event_time(orders: DataFrame) -> DataFrame:
    """Adds ``created_at`` and its event-time instant ``event_time``; rows without one are dropped."""
    rows = orders.withColumn("created_at", order_timestamp("fecha_creacion")).where(F.col("created_at").isNotNull())
    return rows.withColumn("event_time", wall_clock_instant(F.col("created_at")))


def new_rows(orders: DataFrame) -> DataFrame:
    """Drops rows equal in every column to one read before, however long ago."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*orders.columns)), 256))  # JSON leaves nulls out, so they differ from ''
    return orders.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")


def recent_copies(orders: DataFrame) -> DataFrame:
    """Drops rows repeating an order id already seen, within the lateness bound."""
    return with_event_time(orders).withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["id_orden"])


def batch_writer(table_path: str):
    """A ``foreachBatch`` function writing batch ``n`` to ``table_path/batch_id=n``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
    return write


def run_to_end(stream: DataFrame, output_mode: str, table_path: str, checkpoint: str):
    """Runs a streaming query over everything available now, then stops. Returns the query."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:  # a query keeps the settings that it starts with
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(batch_writer(table_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, table_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Reads an update log written by :func:`batch_writer`: per key, the row of the latest batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(full).option("basePath", table_path).parquet(table_path)
    values = [f.name for f in schema.fields if f.name not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- settlement -------------------------------------------------------------------------------

def settlement_updates(orders_stream: DataFrame) -> DataFrame:
    """Per (month, vendor) settlement sums of completed orders, each different row once, updated as they arrive."""
    rows = new_rows(orders_stream.where(is_completed("orden_completada") & F.col("cafeteria").isNotNull()))
    rows = rows.withColumn("created_at", order_timestamp("fecha_creacion")).where(F.col("created_at").isNotNull())
    rows = with_fees(rows).withColumn("period", period(F.to_date("created_at")))
    sums = [F.coalesce(F.sum("monto_value"), F.lit(0)).cast(SUM_TYPE).alias("gross"),
            F.coalesce(F.sum("tasa_value"), F.lit(0)).cast(SUM_TYPE).alias("service_fee")]
    sums += [F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c) for c in FEE_COLUMNS]
    agg = rows.groupBy("period", F.col("cafeteria").alias("vendor")).agg(*sums)
    return agg.select(
        "period", "vendor", "gross", "service_fee",
        (F.col("gross") - F.col("service_fee")).cast(SUM_TYPE).alias("gross_less_fee"),
        *SETTLEMENT_MEASURES[3:],
    )


SETTLEMENT_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType()), T.StructField("vendor", T.StringType())]
    + [T.StructField(c, T.DecimalType(28, 3)) for c in SETTLEMENT_MEASURES]
)


def streaming_vendor_settlement(spark: SparkSession, orders_path: str, work_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per-vendor monthly settlement totals current over the order stream.

    An update-mode aggregation: each micro-batch writes the (month, vendor) rows
    its orders changed, however late these are; the table read back keeps each
    row's latest version. Rows that share an order id but differ all count, as in
    the batch report. Rerunning with the same ``work_dir`` resumes from the
    checkpoint.
    """
    stream = settlement_updates(order_stream(spark, orders_path, max_files_per_trigger))
    table = f"{work_dir}/table"
    run_to_end(stream, "update", table, f"{work_dir}/checkpoint")
    return latest_rows(spark, table, SETTLEMENT_SCHEMA, ["period", "vendor"])


# --- hourly counts ----------------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("vendor", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()), T.StructField("gross", T.DecimalType(28, 3)),
])


def _hourly(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(F.window("event_time", "1 hour").alias("w"), F.col("cafeteria").alias("vendor")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("monto_value"), F.lit(0)).cast(SUM_TYPE).alias("gross")
    )
    return agg.select("vendor", instant_wall_clock(F.col("w.start")).alias("window_start"), "orders", "gross")


def _completed_vendor_rows(rows: DataFrame) -> DataFrame:
    rows = rows.where(is_completed("orden_completada") & F.col("cafeteria").isNotNull())
    return rows.withColumn("monto_value", money("monto"))


def streaming_hourly_orders(spark: SparkSession, orders_path: str, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed orders and gross per vendor and clock hour of creation, over the order stream.

    An append-mode windowed aggregation: a window is written once, when the
    watermark (46 days behind the newest order) passes its end, so no late order
    can still change it. When the available input is exhausted, the windows still
    open are final too; they are computed from the same input in one batch pass.
    """
    stream = _hourly(recent_copies(_completed_vendor_rows(order_stream(spark, orders_path, max_files_per_trigger))))
    table = f"{work_dir}/table"
    run_to_end(stream, "append", table, f"{work_dir}/checkpoint")
    closed = read_or_empty(spark, table, HOURLY_SCHEMA)
    newest = closed.agg(F.max("window_start")).first()[0]  # windows are written in order, so all up to it are done
    source = spark.read.schema(ORDERS).parquet(orders_path)
    batch_rows = _completed_vendor_rows(with_event_time(source)).dropDuplicates(["id_orden"])
    still_open = _hourly(batch_rows)
    if newest is not None:
        still_open = still_open.where(F.col("window_start") > F.lit(newest).cast("timestamp_ntz"))
    return closed.select(*[f.name for f in HOURLY_SCHEMA.fields]).unionByName(still_open)


# --- clean order sink -------------------------------------------------------------------------

CLEAN_SCHEMA = T.StructType([
    T.StructField("id_orden", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("monto", T.DecimalType(18, 3)), T.StructField("tasa", T.DecimalType(18, 3)),
    T.StructField("vendor_net", T.DecimalType(18, 3)), T.StructField("platform_net", T.DecimalType(18, 3)),
])


def _readable(rows: DataFrame) -> Column:
    return money("monto").isNotNull() & order_timestamp("fecha_creacion").isNotNull()


def streaming_completed_orders_sink(spark: SparkSession, orders_path: str, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends each completed order once to a clean table with typed time and fees.

    Rows whose amount or creation time cannot be read go, unchanged, to a
    quarantine table by a second query. Both write through batch-numbered folders,
    so replays after a restart never duplicate rows. Returns the clean table.
    """
    raw = order_stream(spark, orders_path, max_files_per_trigger).where(is_completed("orden_completada"))
    bad = raw.where(~_readable(raw))
    good = raw.where(_readable(raw)).dropDuplicates(["id_orden"])
    good = good.withColumn("created_at", order_timestamp("fecha_creacion"))
    clean = with_fees(good).select(
        "id_orden", "created_at", F.col("monto_value").alias("monto"), F.col("tasa_value").alias("tasa"),
        "vendor_net", "platform_net",
    )
    run_to_end(bad, "append", f"{work_dir}/quarantine", f"{work_dir}/checkpoint-quarantine")
    table = f"{work_dir}/table"
    run_to_end(clean, "append", table, f"{work_dir}/checkpoint")
    return read_or_empty(spark, table, CLEAN_SCHEMA).select(*[f.name for f in CLEAN_SCHEMA.fields])


# DuckDB restatements of the streams' final tables (after all input).
STREAMING_HOURLY_ORDERS_SQL = f"""
SELECT cafeteria AS vendor, date_trunc('hour', created_at) AS window_start, count(*) AS orders,
       CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross
FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE cafeteria IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

STREAMING_COMPLETED_ORDERS_SINK_SQL = f"""
SELECT DISTINCT id_orden, created_at, m AS monto, t AS tasa, vendor_net, platform_net
FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE m IS NOT NULL AND created_at IS NOT NULL
"""

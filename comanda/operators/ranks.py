"""Order statistics computed over range partitions, so no group is gathered into one task.

A group (one vendor, say) may hold a third of all rows. Rows are
range-partitioned on (group, value), which splits such a group across many
partitions; each partition ranks its own rows, and the rank of a row within its
whole group adds the counts of that group in earlier partitions. Those carried
counts live in a table of one row per (group, partition) pair, at most
``groups + partitions`` rows, and a group spans at most all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.sources.sinks import materialize


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count; its default parallelism when that is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if str(value).isdigit() else spark.sparkContext.defaultParallelism


def range_partitioned(df: DataFrame, keys: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``keys`` (names or sort orders) with the partition number in ``_part``.

    The partition count is fixed (default: the session's shuffle partitions), so
    adaptive execution never coalesces these partitions and every read of them
    numbers them alike.

    Callers that read the result twice see the same partitions: both reads use
    the one range shuffle (Spark reuses an exchange that appears twice in a
    plan); where exchange reuse is turned off the rows are stored once in
    shared storage instead.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        ranged = materialize(ranged, "ranged")
    return ranged


def exact_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Per non-null ``key``: exact quantiles of the non-null ``value`` (a double), by column name.

    With ``n`` values in ascending order, quantile ``q`` lies at place ``1 + q * (n - 1)``,
    interpolated between its neighbours. The second read of the range shuffle keeps only
    the rows of the few partitions that hold a wanted rank, and only those are numbered.
    """
    rows = df.select(key, F.col(value).cast("double").alias("_v"))
    # Nulls are dropped after the partition number is assigned: a filter does not
    # move below that point, so the input keeps the plan shape of the caller's other
    # uses of ``df`` and their shuffles are shared rather than run twice.
    ranged = range_partitioned(rows, [key, "_v"], partitions).where(
        F.col(key).isNotNull() & F.col("_v").isNotNull()
    )
    blocks = ranged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        key, "_part", "_c",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )

    def place(q: float) -> Column:
        return F.lit(float(q)) * (F.col("_n") - 1) + 1

    ranks = F.array_distinct(F.array(*[end(place(q)) for q in quantiles.values() for end in (F.floor, F.ceil)]))
    inside = F.filter(ranks, lambda r: (r > F.col("_before")) & (r <= F.col("_before") + F.col("_c")))
    # A few rows per group; adaptive execution broadcasts them when their measured
    # size allows, without a separate counting job.
    targets = blocks.withColumn("_ranks", inside).where(F.size("_ranks") > 0).select(key, "_part", "_before", "_n", "_ranks")
    picked = ranged.join(targets, [key, "_part"])
    within = Window.partitionBy(key, "_part").orderBy("_v")
    ranked = picked.withColumn("_r", F.row_number().over(within) + F.col("_before")).where(F.array_contains("_ranks", F.col("_r")))
    found = ranked.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_at"), F.first("_n").alias("_n"))

    def between(q: float) -> Column:
        low, high = F.col("_at")[F.floor(place(q))], F.col("_at")[F.ceil(place(q))]
        return low + (high - low) * (place(q) - F.floor(place(q)))

    return found.select(key, *[between(q).cast("double").alias(name) for name, q in quantiles.items()])


def exact_median(df: DataFrame, key: str, value: str, name: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """Per non-null ``key``: the exact median of the non-null ``value``, the mean of the middle two when even."""
    return exact_quantiles(df, key, value, {name: 0.5}, partitions)


def greatest_before(df: DataFrame, time: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the greatest ``value`` among all rows with a strictly smaller ``time``, a whole number.

    Rows without a ``time`` get null and count for none. Rows are split into ranges of
    ``time`` and stored; each range looks back within itself and takes over one value from
    those before it. A time that very many rows share may span ranges, and they still
    don't count for one another.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, F.col(time), F.monotonically_increasing_id())
    ranged = materialize(ranged.withColumn("_part", F.spark_partition_id()), "time-ranges")
    dated = ranged.where(F.col(time).isNotNull())
    ends = dated.groupBy("_part").agg(F.min(time).alias("_low"), F.max(time).alias("_high"))
    tops = dated.join(F.broadcast(ends), "_part").groupBy("_part", "_low", "_high").agg(
        F.max(value).alias("whole"), F.max(F.when(F.col(time) < F.col("_high"), F.col(value))).alias("below"))
    ranges = sorted(tops.collect(), key=lambda r: r["_part"])  # one row per range
    carried = []
    for i, row in enumerate(ranges):
        earlier = [r["whole"] for r in ranges[:i]]
        smaller = [r["whole"] if r["_high"] < row["_low"] else r["below"] for r in ranges[:i]]
        carried.append((row["_part"], row["_low"], *[max((v for v in vs if v is not None), default=None) for vs in (earlier, smaller)]))
    kind = df.schema[value].dataType
    carried = df.sparkSession.createDataFrame(carried, T.StructType([
        T.StructField("_part", T.IntegerType()), T.StructField("_low", T.LongType()),
        T.StructField("_earlier", kind), T.StructField("_smaller", kind)]))
    counted = F.when(F.col(time).isNotNull(), F.col(value))  # a window takes null times for the earliest
    inside = F.max(counted).over(Window.partitionBy("_part").orderBy(time).rangeBetween(Window.unboundedPreceding, -1))
    carry = F.when(F.col(time) == F.col("_low"), F.col("_smaller")).otherwise(F.col("_earlier"))
    seen = ranged.withColumn("_inside", inside).join(F.broadcast(carried), "_part", "left")
    return seen.select(*df.columns, F.when(F.col(time).isNotNull(), F.greatest("_inside", carry)).alias(name))


def running_total(df: DataFrame, key: str, time: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``key`` up to and including this ``time``.

    Each pair of ``key`` and ``time`` must occur once. Rows are split into ranges of both and
    stored, so a key with very many rows spreads over many tasks; each range sums within itself
    and takes over one total per key from those before it.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = materialize(df.repartitionByRange(n, key, time).withColumn("_part", F.spark_partition_id()), "time-ranges")
    totals = ranged.groupBy(key, "_part").agg(F.sum(value).alias("_sum"))  # a key's ranges, at most n
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy(key, "_part").orderBy(time).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("_inside", inside).join(carried, [key, "_part"]).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + F.col("_inside")).alias(name))

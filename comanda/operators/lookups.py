"""Dimension lookups: replacing ids with names.

Dimension tables can hold one id more than once (a vendor re-registered under a
new name); :func:`latest_per_key` keeps one row per id before a lookup so the
lookup never multiplies the rows it labels. A dimension is broadcast only after
its row count is checked against a bound; above it the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.parsing import order_timestamp

# Largest dimension that a lookup ships to every task instead of shuffling: rows, and bytes of
# its values (text and binary by their length, other values by their fixed width).
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Stored width in bytes of fixed-size values.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DecimalType: 16, T.DateType: 4, T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def latest_per_key(dim: DataFrame, key: Column, value_cols: list[str],
                   order_by: list[Column]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order_by`` (nulls lowest).

    A two-phase aggregate (``max_by`` on a struct), so a key repeated many times
    never gathers in one task.
    """
    rank = F.struct(*order_by)
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank)
    return (
        dim.withColumn("_key", key)
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(picked.alias("_v"))
        .select(F.col("_key").alias("key"), *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def latest_vendor_names(vendors: DataFrame, key: Column | None = None) -> DataFrame:
    """Vendor id -> name, the latest registration winning and ties going to the greatest name.

    Columns ``key`` and ``nombre``; ``key`` defaults to the id text as written.
    """
    key = F.col("id") if key is None else key
    order = [order_timestamp("fecha_registro"), F.col("fecha_registro"), F.col("nombre")]
    return latest_per_key(vendors, key, ["nombre"], order)


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    width = _FIXED_WIDTH.get(type(t))
    if width is not None:
        return F.lit(width)
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def sized_for_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                        max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows whose values take at
    most ``max_bytes``, else unchanged (the join then shuffles).

    Rows and bytes are measured exactly, in one small job over the (already
    reduced) dimension.
    """
    row_bytes = sum((_value_bytes(f) for f in dim.schema.fields), F.lit(0))
    size = dim.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return F.broadcast(dim) if size["rows"] <= max_rows and size["bytes"] <= max_bytes else dim


def hot_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """The values of ``key`` held by more than ``share`` of ``df``'s rows.

    There can be at most ``1 / share`` of them (a thousand by default), which is
    the bound that lets :func:`join_hot_split` broadcast their rows.
    """
    total = df.count()
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_rows") > F.lit(total * share)
    ).select(key)


def join_hot_split(large: DataFrame, per_key: DataFrame, key: str, hot: DataFrame,
                   how: str = "inner") -> DataFrame:
    """Joins ``large`` to ``per_key`` (one row per key) without sending a hot key to one task.

    Rows of ``large`` whose key is in ``hot`` (from :func:`hot_keys`, so a bounded
    set) join a broadcast of the matching ``per_key`` rows, at most one per hot
    key, where they lie; only the other rows shuffle on ``key``. With no hot key
    it is the plain join. ``hot`` is read once per call, so pass it stored
    (it is at most ``1 / share`` rows).
    """
    if hot.isEmpty():
        return large.join(per_key, key, how)
    flags = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    marked = large.join(flags, key, "left")
    hot_rows = marked.where(F.col("_hot")).drop("_hot")
    cold_rows = marked.where(F.col("_hot").isNull()).drop("_hot")
    hot_side = F.broadcast(per_key.join(flags, key, "left_semi"))
    return hot_rows.join(hot_side, key, how).unionByName(cold_rows.join(per_key, key, how))

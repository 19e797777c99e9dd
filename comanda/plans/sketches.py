"""Approximate reports: distinct customers, amount quantiles and best sellers in bounded memory.

Each is one pass of mergeable summaries: HyperLogLog++ registers for distinct
counts, Greenwald-Khanna summaries for quantiles and Misra-Gries counters for
heavy hitters. Tasks build summaries of fixed size and only the summaries are
shuffled, so memory per task does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.parsing import MONEY_TYPE, period
from comanda.operators.lookups import sized_for_broadcast
from comanda.operators.orders import completed, completed_distinct, with_amounts, with_times, with_vendor
from comanda.plans.orders import order_lines
from comanda.sources.sinks import materialize

# Relative standard deviation of the distinct-count sketch: 95% of estimates fall within about 2%.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly, so small counts carry no error.
EXACT_BELOW = 1000
# Rank accuracy of the quantile summaries: a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per Misra-Gries summary: estimates fall short of exact by at most total / (counters + 1).
HEAVY_HITTER_COUNTERS = 10_000


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per vendor and month of completed orders.

    Large groups use HyperLogLog++; groups estimated below ``EXACT_BELOW`` are
    recounted exactly over their own (bounded) rows, so small counts are exact.
    The estimates (one row per group) are stored once, so the size check and the
    final join do not recompute them.
    """
    rows = with_vendor(with_times(completed(orders))).where(F.col("created_date").isNotNull())
    customer = F.trim("documento_cliente")
    rows = rows.select(
        "vendor", period("created_date").alias("period"),
        F.when(customer != "", customer).alias("customer"),
    )
    approx = materialize(rows.groupBy("vendor", "period").agg(
        F.approx_count_distinct("customer", DISTINCT_RSD).alias("approx")
    ), "distinct-estimates")
    small = approx.where(F.col("approx") < EXACT_BELOW).select("vendor", "period")
    exact = (
        rows.where(F.col("customer").isNotNull())
        .join(sized_for_broadcast(small), ["vendor", "period"], "left_semi")
        .groupBy("vendor", "period").agg(F.countDistinct("customer").alias("exact"))
    )
    joined = approx.join(exact, ["vendor", "period"], "left")
    small_flag = F.col("approx") < EXACT_BELOW
    customers = F.when(small_flag, F.coalesce(F.col("exact"), F.lit(0))).otherwise(F.col("approx"))
    return joined.select("vendor", "period", customers.cast("bigint").alias("customers"))


def approx_amount_quantiles(orders: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Per vendor: the exact count of readable amounts and approximate quartiles and 95th percentile."""
    rows = with_amounts(with_vendor(completed_distinct(orders, "cafeteria", "monto", "tasa"))).where(F.col("monto_value").isNotNull())
    q = F.percentile_approx("monto_value", list(probabilities), QUANTILE_ACCURACY)
    out = rows.groupBy("vendor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return out.select(
        "vendor", "n", *[F.get("_q", i).cast(MONEY_TYPE).alias(n) for i, n in enumerate(names)]
    )


def _misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Keeps the ``counters`` largest weights after subtracting the (counters+1)-th largest."""
    if len(counts) <= counters:
        return counts
    top = counts.nlargest(counters + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def _summaries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            weights = batch.groupby("producto", sort=False)["cantidad"].sum()
            summary = _misra_gries(summary.add(weights, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"producto": summary.index.astype(object), "weight": summary.values.astype("int64")})
    return summarise


def approx_top_products(orders: DataFrame, k: int = 20, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Approximate best sellers by units, from one pass of mergeable Misra-Gries summaries.

    Each task folds its line items into at most ``counters`` weighted counters; the
    summaries are merged by summing counters per product and reducing once more
    to ``counters`` entries. Every estimate is at most ``total / (counters + 1)``
    below the exact units, so every product above ``total / k`` is returned.
    """
    lines = order_lines(orders).select("producto", F.greatest(F.col("cantidad"), F.lit(0)).alias("cantidad"))
    partial = lines.mapInPandas(_summaries(counters), "producto string, weight bigint")
    merged = partial.groupBy("producto").agg(F.sum("weight").alias("weight"))
    top = merged.orderBy(F.desc("weight"), "producto").limit(counters + 1)
    # The final reduction runs inside the plan over at most ``counters + 1`` rows.
    everything = Window.partitionBy()
    cut = F.when(F.count(F.lit(1)).over(everything) > counters, F.min("weight").over(everything)).otherwise(0)
    reduced = top.withColumn("units_estimate", (F.col("weight") - cut).cast("bigint")).where(
        F.col("units_estimate") > 0
    )
    best = reduced.orderBy(F.desc("units_estimate"), "producto").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("units_estimate"), "producto")).cast("int")
    return best.select(rank.alias("rank"), "producto", "units_estimate")

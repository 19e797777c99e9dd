"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from comanda.plans import orders as O
from comanda.plans import reports as R
from comanda.plans import sketches as K
from comanda.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def orders(spark, request):
    return read_table(spark, request.getfixturevalue(request.param), "ordenes")


def test_distinct_customers_exact_when_small(orders):
    got = {(r["vendor"], r["period"]): r["customers"] for r in K.approx_distinct_customers(orders).collect()}
    from comanda.operators.orders import completed, with_times, with_vendor
    from comanda.functions.parsing import period
    rows = with_vendor(with_times(completed(orders))).where(F.col("created_date").isNotNull())
    c = F.trim("documento_cliente")
    exact = rows.groupBy("vendor", period("created_date").alias("period")).agg(
        F.countDistinct(F.when(c != "", c)).alias("n")).collect()
    want = {(r["vendor"], r["period"]): r["n"] for r in exact}
    assert got.keys() == want.keys()
    for key, n in want.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_error(orders):
    from comanda.operators.orders import completed_distinct, with_amounts, with_vendor
    rows = with_amounts(with_vendor(completed_distinct(orders))).where(F.col("monto_value").isNotNull())
    values = rows.select("vendor", "monto_value").toPandas()
    got = K.approx_amount_quantiles(orders).toPandas().set_index("vendor")
    for vendor, grp in values.groupby("vendor"):
        xs = sorted(grp["monto_value"])
        n = len(xs)
        assert got.loc[vendor, "n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = got.loc[vendor, col]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_products_bounds(orders):
    exact = R.product_popularity(O.order_lines(orders)).toPandas().set_index("producto")["units"]
    total = int(exact.clip(lower=0).sum())
    k = 20
    got = K.approx_top_products(orders, k=k, counters=30).toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    for _, r in got.iterrows():
        assert exact[r["producto"]] - total / 31 - 1e-9 <= r["units_estimate"] <= exact[r["producto"]]
    heavy = set(exact[exact > total / k].index)
    assert heavy <= set(got["producto"])


def test_misra_gries_merge_on_built_counts():
    s = pd.Series({"a": 10, "b": 5, "c": 1, "d": 1})
    assert K._misra_gries(s, 2).to_dict() == {"a": 9, "b": 4}
    assert K._misra_gries(s, 10).to_dict() == s.to_dict()

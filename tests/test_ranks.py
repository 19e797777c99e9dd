"""Exact medians over range partitions against a brute-force median per group."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from comanda.operators.ranks import exact_median, exact_quantiles, greatest_before


def _rows():
    # Made-up values: key "hot" holds a third of the rows, with many ties; one key has an
    # even count, one a single value, and some keys or values are null.
    rows = []
    for i in range(900):
        key = "hot" if i % 3 == 0 else f"k{i % 13}"
        rows.append((key, float((i * 7919) % 97) / 4))
    rows += [("even", 1.0), ("even", 10.0), ("even", 4.0), ("even", 2.5)]
    rows += [("single", -3.5), (None, 5.0), ("hot", None), ("nulls_only", None)]
    return rows


@pytest.mark.parametrize("partitions", [None, 1, 3, 7])
def test_exact_median_matches_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "v", partitions=partitions).collect()}
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        if k is not None and v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: statistics.median(vs) for k, vs in groups.items()}
    assert got["even"] == 3.25 and got["single"] == -3.5


def test_exact_median_without_exchange_reuse(spark):
    df = spark.createDataFrame(_rows(), "k string, v double")
    expected = sorted(tuple(r) for r in exact_median(df, "k", "v", partitions=4).collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(tuple(r) for r in exact_median(df, "k", "v", partitions=4).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_quantiles_are_interpolated(spark, partitions):
    df = spark.createDataFrame(_rows(), "k string, v double")
    wanted = {"low": 0.0, "p90": 0.9, "p99": 0.99, "high": 1.0}
    got = {r["k"]: [r[name] for name in wanted] for r in exact_quantiles(df, "k", "v", wanted, partitions).collect()}
    for key in {k for k, v in _rows() if k is not None and v is not None}:
        values = [v for k, v in _rows() if k == key and v is not None]
        assert got[key] == pytest.approx(np.quantile(values, list(wanted.values())).tolist())


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_greatest_before_ignores_equal_times(spark, partitions):
    # Made-up rows: a third share one time, others come in twos, and some lack time or value.
    rows = [(None if i % 29 == 0 else 500 if i % 3 == 0 else i // 2 * 7 % 1000, None if i % 31 == 0 else i * 37 % 401, i) for i in range(600)]
    df = spark.createDataFrame(rows, "t long, v int, i int")
    got = {r["i"]: r["best"] for r in greatest_before(df, "t", "v", "best", partitions).collect()}
    assert got == {i: None if t is None else max((v for u, v, _ in rows if u is not None and v is not None and u < t), default=None)
                   for t, _, i in rows}

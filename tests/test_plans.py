"""Physical plans: no row-at-a-time Python, lookups broadcast, top-k without a global sort, skew-safe totals."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comanda.plans import customers as CU
from comanda.plans import orders as O
from comanda.plans import reports as R
from comanda.plans import vendors as V
from comanda.sources.schemas import ORDERS
from comanda.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def orders(spark, small_dir):
    return read_table(spark, small_dir, "ordenes")


@pytest.mark.parametrize("build", [
    lambda o: O.order_lines(o),
    lambda o: V.item_total_mismatch(o),
    lambda o: CU.customer_running_spend(o),
    lambda o: V.product_pairs(o),
])
def test_no_python_evaluation(orders, build):
    plan = _plan(build(orders))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_bounded(orders):
    plan = R.customer_totals(orders).orderBy(F.desc("orders"), "nombre_cliente").limit(10)._jdf \
        .queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_running_spend_with_one_dominant_customer(spark, partitions):
    # Made-up orders: one customer places a third of them, spread over many hours and days,
    # with some orders sharing a creation time and some without a readable amount.
    rows = []
    start = datetime(2024, 3, 1, 8, 0)
    for i in range(600):
        doc = "HOT" if i % 3 == 0 else f"c{i % 17}"
        ts = start + timedelta(minutes=37 * (i - i % 5))
        amount = "n/a" if i % 11 == 0 else str(1000 + i)
        rows.append(tuple({"id_orden": f"o{i:04d}", "documento_cliente": doc, "fecha_creacion": ts.isoformat(),
                           "monto": amount, "orden_completada": "Completada"}.get(f.name) for f in ORDERS.fields))
    orders = spark.createDataFrame(rows, ORDERS)
    got = {r["id_orden"]: (r["order_number"], r["running_gross"])
           for r in CU.customer_running_spend(orders, partitions).collect()}
    w = Window.partitionBy("documento_cliente").orderBy("created_at", "id_orden")
    brute = CU.customer_orders(orders).select(
        "id_orden", F.row_number().over(w).alias("n"),
        F.sum(F.coalesce("monto_value", F.lit(0))).over(w).alias("g")).collect()
    assert len(got) == 600
    assert got == {r["id_orden"]: (r["n"], r["g"]) for r in brute}


def test_running_spend_without_exchange_reuse(spark):
    # Made-up orders for two customers; with exchange reuse off the partitioned rows are stored first.
    rows = [tuple({"id_orden": f"r{i}", "documento_cliente": "A" if i % 2 else "B",
                   "fecha_creacion": f"2024-05-0{1 + i % 9}T10:00:00", "monto": str(i),
                   "orden_completada": "completada"}.get(f.name) for f in ORDERS.fields) for i in range(40)]
    orders = spark.createDataFrame(rows, ORDERS)
    expected = sorted(tuple(r) for r in CU.customer_running_spend(orders, 5).collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(tuple(r) for r in CU.customer_running_spend(orders, 5).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == expected and len(got) == 40


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_split_join_equals_plain_join(spark, how):
    from comanda.operators.lookups import hot_keys, join_hot_split
    # Made-up rows: key "hot" holds a third of them; some keys have no match.
    large = spark.createDataFrame([("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)], "k string, v int")
    per_key = spark.createDataFrame([(f"k{i}", i * 10) for i in range(0, 50, 2)] + [("hot", -1)], "k string, w int")
    hot = hot_keys(large, "k", share=0.05)
    assert [r["k"] for r in hot.collect()] == ["hot"]
    got = sorted(tuple(r) for r in join_hot_split(large, per_key, "k", hot, how).select("k", "v", "w").collect())
    want = sorted(tuple(r) for r in large.join(per_key, "k", how).select("k", "v", "w").collect())
    assert got == want


@pytest.mark.parametrize("build", [
    lambda o: CU.customer_running_spend(o),
    lambda o: V.fulfilment_time_by_vendor(o),
])
def test_hot_groups_are_range_partitioned(orders, build):
    plan = _plan(build(orders)).lower()
    assert "rangepartitioning" in plan
    assert "percentile(" not in plan and "median(" not in plan


def test_broadcast_needs_both_row_and_byte_bounds(spark):
    from comanda.operators.lookups import sized_for_broadcast
    # Made-up dimension: 100 rows, each with a 1,000-character name and a number.
    dim = spark.createDataFrame([(i, "x" * 1000) for i in range(100)], "id int, nombre string")
    assert sized_for_broadcast(dim) is not dim
    assert sized_for_broadcast(dim, max_bytes=100 * 1004) is not dim
    assert sized_for_broadcast(dim, max_bytes=100 * 1004 - 1) is dim
    assert sized_for_broadcast(dim, max_rows=99) is dim

"""Customer, vendor and quality analytics against SQL restatements or brute force."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from comanda.plans import customers as CU
from comanda.plans import quality as Q
from comanda.plans import vendors as V
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows

PARAMS = {"as_of": "DATE '2024-11-15'"}


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def orders(spark, source):
    return read_table(spark, source, "ordenes")


@pytest.mark.parametrize("name", [
    "customer_monthly_activity", "customer_running_spend", "repeat_customer_rate", "customer_cohorts",
])
def test_customer_reports(orders, source, name):
    assert_same_rows(getattr(CU, name)(orders), source, getattr(CU, f"{name.upper()}_SQL"))


def test_orphans(spark, orders, source):
    got = CU.orphan_customer_orders(orders, read_table(spark, source, "usuarios_app"))
    assert_same_rows(got, source, CU.ORPHAN_CUSTOMER_ORDERS_SQL)


@pytest.mark.parametrize("name", [
    "vendor_daily_revenue", "product_sales_by_vendor_month", "cancellation_rate_by_vendor",
    "fulfilment_time_by_vendor", "item_total_mismatch", "product_pairs",
])
def test_vendor_reports(orders, source, name):
    assert_same_rows(getattr(V, name)(orders), source, getattr(V, f"{name.upper()}_SQL"))


def test_lookup_reports(spark, orders, source):
    assert_same_rows(V.city_revenue(orders, read_table(spark, source, "instituciones")), source, V.CITY_REVENUE_SQL)
    vendors = read_table(spark, source, "cafeterias")
    assert_same_rows(V.unknown_vendor_orders(orders, vendors), source, V.UNKNOWN_VENDOR_ORDERS_SQL)
    products = read_table(spark, source, "productos")
    assert_same_rows(V.unmatched_item_names(orders, products), source, V.UNMATCHED_ITEM_NAMES_SQL)
    assert_same_rows(V.ordered_products_out_of_stock(orders, products, date(2024, 11, 15)), source,
                     V.ORDERED_PRODUCTS_OUT_OF_STOCK_SQL, PARAMS)


def test_quality_profile(orders, source):
    got = Q.order_quality_profile(orders)
    assert_same_rows(got, source, Q.ORDER_QUALITY_PROFILE_SQL)


def test_ingest_validate(spark, source, tmp_path):
    got = Q.snapshot_ingest_validate(spark, source, str(tmp_path / "q"))
    assert_same_rows(got, source, Q.SNAPSHOT_INGEST_VALIDATE_SQL)
    quarantined = spark.read.parquet(str(tmp_path / "q")).count()
    assert quarantined == got.where(F.col("table_name") == "ordenes").first()["rows_quarantined"]
    assert spark.table("cafeterias").count() == got.where(F.col("table_name") == "cafeterias").first()["rows_read"]


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for doc, phone in pairs:
        find(doc)
        if phone:
            if phone in by_phone:
                a, b = find(doc), find(by_phone[phone])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_phone[phone] = doc
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    return {d: (min(g), len(g)) for g in groups.values() for d in g}


def test_identity_resolution_matches_union_find(spark, orders, source):
    users = read_table(spark, source, "usuarios_app")
    got = {r["documento"]: (r["person"], r["size"]) for r in CU.customer_identity_resolution(orders, users).collect()}
    from comanda.functions.parsing import phone_key
    rows = orders.select(F.trim("documento_cliente").alias("d"), phone_key("celular_cliente").alias("p")).unionByName(
        users.select(F.trim("documento").alias("d"), phone_key("celular").alias("p"))
    ).where(F.col("d").isNotNull() & (F.col("d") != "")).collect()
    want = _components([(r["d"], r["p"]) for r in rows])
    assert got == want


def test_identity_resolution_on_built_chain(spark):
    # Made-up customers: a chain a-b-c linked by two phones, and a loner.
    orders = spark.createDataFrame(
        [("c", "300 111 2222"), ("b", "+57 300-111-2222"), ("b", "3109998888"), ("a", "310 999 8888"), ("z", None)],
        "documento_cliente string, celular_cliente string",
    )
    users = spark.createDataFrame([("y", "12")], "documento string, celular string")
    got = {r["documento"]: (r["person"], r["size"]) for r in CU.customer_identity_resolution(orders, users).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "z": ("z", 1), "y": ("y", 1)}


def test_identity_resolution_with_one_busy_phone(spark):
    # Made-up customers: a third of all documents share one phone, the rest pair up
    # through their own phones, and one pair links to the busy phone's group.
    pairs = []
    for i in range(300):
        doc = f"d{i:03d}"
        phone = "3000000000" if i % 3 == 0 else f"31{i // 2:08d}"
        pairs.append((doc, phone))
    pairs.append(("d001", "3000000000"))
    orders = spark.createDataFrame(pairs, "documento_cliente string, celular_cliente string")
    users = spark.createDataFrame([("u1", None)], "documento string, celular string")
    got = {r["documento"]: (r["person"], r["size"]) for r in CU.customer_identity_resolution(orders, users).collect()}
    want = _components(pairs + [("u1", None)])
    assert got == want
    assert got["d000"][1] > 100

"""Order tables and operational reports against their SQL restatements."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from comanda.functions.parsing import pickup_time
from comanda.operators.orders import order_timestamps, with_times
from comanda.plans import orders as O
from comanda.plans import reports as R
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows

AS_OF = date(2024, 11, 15)
PARAMS = {"as_of": "DATE '2024-11-15'"}


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def orders(spark, source):
    return read_table(spark, source, "ordenes")


def test_order_fees(orders, source):
    fees = O.order_fees(orders)
    assert_same_rows(fees, source, O.ORDER_FEES_SQL)
    bad = fees.where(F.abs(F.col("vendor_net") + F.col("platform_net") - F.col("gross_net")) > 0.003).count()
    assert bad == 0


def test_order_timestamps(orders, source):
    assert_same_rows(order_timestamps(orders), source, O.ORDER_TIMESTAMPS_SQL)


def test_completed_orders(orders, source):
    assert_same_rows(O.completed_orders(orders), source, O.COMPLETED_ORDERS_SQL)


def test_order_lines(orders, source):
    assert_same_rows(O.order_lines(orders), source, O.ORDER_LINES_SQL)


def test_orders_dedup(orders, source):
    got = O.orders_dedup(orders)
    assert got.count() == orders.select("id_orden").distinct().count()
    assert_same_rows(got, source, O.ORDERS_DEDUP_SQL)


def test_normalize_orders_has_report_columns(orders):
    got = O.normalize_orders(orders)
    assert got.columns == O.REPORT_COLUMNS and len(got.columns) == 33
    assert got.count() == orders.dropDuplicates().count()


def test_normalize_orders_newest_first(orders):
    ids = [r["id_orden"] for r in O.normalize_orders(orders).select("id_orden").collect()]
    rows = with_times(orders.dropDuplicates()).select(
        "created_at", pickup_time("hora_recogida").alias("pickup"), "id_orden").collect()

    def key(r):
        return (r["created_at"] is None, -(r["created_at"] - datetime(1970, 1, 1)).total_seconds() if r["created_at"] else 0,
                r["pickup"] is None, tuple(-ord(ch) for ch in (r["pickup"] or "")), r["id_orden"])
    assert ids == [r["id_orden"] for r in sorted(rows, key=key)]


@pytest.mark.parametrize("name", [
    "daily_orders", "status_counts", "customer_totals", "status_by_receipt", "institution_revenue",
    "takeaway_split",
])
def test_order_reports(orders, source, name):
    got = getattr(R, name)(orders)
    assert_same_rows(got, source, getattr(R, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["peak_hours", "period_audit"])
def test_month_reports(orders, source, name):
    assert_same_rows(getattr(R, name)(orders, AS_OF), source, getattr(R, f"{name.upper()}_SQL"), PARAMS)


def test_line_reports(orders, source):
    lines = O.order_lines(orders)
    assert_same_rows(R.daily_product_quantity(lines), source, R.DAILY_PRODUCT_QUANTITY_SQL)
    assert_same_rows(R.product_popularity(lines), source, R.PRODUCT_POPULARITY_SQL)
    assert_same_rows(R.last_month_product_quantity(lines, AS_OF), source, R.LAST_MONTH_PRODUCT_QUANTITY_SQL, PARAMS)


def test_top_k(orders, source):
    lines = O.order_lines(orders)
    got = R.top_k(R.customer_totals(orders), "orders", "nombre_cliente")
    assert_same_rows(got, source, R.TOP_CUSTOMERS_SQL)
    assert [r["rank"] for r in got.collect()] == list(range(1, 11))
    assert_same_rows(R.top_k(R.product_popularity(lines), "units", "producto"), source, R.TOP_PRODUCTS_SQL)
    assert_same_rows(R.top_k(R.institution_revenue(orders), "gross", "institucion"), source, R.TOP_INSTITUTIONS_SQL)


def test_newest_first_ranking_matches_sql(orders, source):
    assert_same_rows(R.newest_first_ranking(orders), source, R.NEWEST_FIRST_RANKING_SQL)


def test_newest_first_positions(orders):
    rows = R.newest_first_ranking(orders).collect()
    assert [r["position"] for r in rows] == list(range(1, orders.count() + 1))
    def key(r):
        return (r["created_at"] is None, -(r["created_at"].timestamp()) if r["created_at"] else 0,
                r["pickup_time"] is None, tuple(-ord(ch) for ch in (r["pickup_time"] or "")), r["id_orden"])
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_newest_first_positions_without_exchange_reuse(spark, orders):
    expected = sorted(tuple(r) for r in R.newest_first_ranking(orders).collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(tuple(r) for r in R.newest_first_ranking(orders).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == expected

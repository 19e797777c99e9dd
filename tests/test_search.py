"""Table search and paging: SQL check, case folding, empty terms and page positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comanda.plans import search as SE
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_default_search_matches_sql(spark, source):
    d = SE.DEFAULT_SEARCH
    got = SE.table_search_page(read_table(spark, source, d["table"]), d["term"], d["sort"], d["page"], d["size"])
    assert_same_rows(got, source, SE.TABLE_SEARCH_PAGE_SQL)
    assert [r["position"] for r in got.collect()] == list(range(1, got.count() + 1))


def test_case_folding_and_empty_term(spark, small_dir):
    orders = read_table(spark, small_dir, "ordenes")
    lower = SE.search_rows(orders, "piña").count()
    assert lower > 0 and SE.search_rows(orders, "PIÑA").count() == lower
    assert SE.search_rows(orders, "").count() == orders.count()
    assert SE.search_rows(orders, None).count() == orders.count()


def test_nulls_never_match(spark):
    # Made-up rows: a null cell must not match the text "None" or "null".
    df = spark.createDataFrame([("a", None), ("b", "null")], "k string, v string")
    assert [r["k"] for r in SE.search_rows(df, "null").collect()] == ["b"]
    assert SE.search_rows(df, "none").count() == 0


def test_pages_continue(spark, small_dir):
    vendors = read_table(spark, small_dir, "cafeterias")
    first = SE.sorted_page(vendors, [("nombre", "asc")], 0, 7).collect()
    second = SE.sorted_page(vendors, [("nombre", "asc")], 1, 7).collect()
    assert [r["position"] for r in second] == list(range(8, 15))
    everything = [r["nombre"] for r in vendors.orderBy(F.asc_nulls_last("nombre")).collect()]
    assert [r["nombre"] for r in first + second] == everything[:14]

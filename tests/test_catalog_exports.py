"""Catalog cleaning and order exports: SQL checks, round trips and partition layout."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comanda import jobs
from comanda.plans import catalog as C
from comanda.plans import exports as X
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_products(spark, source):
    typed = C.products_typed(read_table(spark, source, "productos"))
    assert_same_rows(typed, source, C.PRODUCTS_TYPED_SQL)
    assert_same_rows(C.product_stats(typed), source, C.PRODUCT_STATS_SQL)


def test_ingredients(spark, source):
    ing = read_table(spark, source, "ingredientes")
    wide = C.ingredient_options_wide(ing)
    w = C.option_width(ing)
    assert len([c for c in wide.columns if c.startswith("opcion_")]) == 2 * w
    assert "opciones" not in wide.columns and wide.count() == ing.count()
    assert_same_rows(C.option_fill_counts(ing), source, C.OPTION_FILL_COUNTS_SQL)


def test_options_on_built_rows(spark):
    D = Decimal
    rows = [("a", [(D("1.0005"), "x"), (D("2"), "y")]), ("b", [(D("3"), "z")]), ("c", []), ("d", None)]
    ing = spark.createDataFrame(rows, "id string, opciones array<struct<precio:decimal(18,4),ingrediente:string>>")
    wide = C.ingredient_options_wide(ing).orderBy("id").collect()
    assert str(wide[0]["opcion_1_precio"]) == "1.000"
    assert wide[2]["opcion_1_precio"] is None and wide[3]["opcion_2_ingrediente"] is None
    counts = {r["column_name"]: r["filled"] for r in C.option_fill_counts(ing).collect()}
    assert counts == {"opcion_1_precio": 2, "opcion_1_ingrediente": 2, "opcion_2_precio": 1, "opcion_2_ingrediente": 1}


def test_cities(spark, source):
    inst = read_table(spark, source, "instituciones")
    assert_same_rows(C.city_activity_pivot(inst), source, C.CITY_ACTIVITY_PIVOT_SQL)
    assert_same_rows(C.city_active_share(inst), source, C.CITY_ACTIVE_SHARE_SQL)


def test_monthly_export_round_trip(spark, source, tmp_path):
    out = str(tmp_path / "m")
    got = jobs.completed_orders_monthly_export(spark, source, since=date(2024, 1, 1), output_dir=out)
    assert_same_rows(got, source, X.COMPLETED_ORDERS_MONTHLY_EXPORT_SQL, {"since": "DATE '2024-01-01'"})
    parts = sorted(p for p in os.listdir(out) if p.startswith("period="))
    assert parts and parts[0] == "period=2024-01"
    assert got.where(F.col("period") == "2024-11").select("mes").distinct().collect()[0][0] == "Noviembre 2024"


def test_exports_write_nothing_when_empty(spark, small_dir, tmp_path):
    out = str(tmp_path / "none")
    got = jobs.completed_orders_range_export(spark, small_dir, start=date(2030, 1, 1), end=date(2030, 2, 1),
                                             output_dir=out)
    assert got.count() == 0 and "created_date" in got.columns
    assert not os.path.exists(out)
    out2 = str(tmp_path / "none2")
    assert jobs.completed_orders_monthly_export(spark, small_dir, since=date(2030, 1, 1), output_dir=out2).count() == 0
    assert not os.path.exists(out2)


def test_range_export(spark, source, tmp_path):
    got = jobs.completed_orders_range_export(spark, source, start=date(2024, 3, 1), end=date(2024, 3, 31),
                                             output_dir=str(tmp_path / "r"))
    assert_same_rows(got, source, X.COMPLETED_ORDERS_RANGE_EXPORT_SQL,
                     {"start": "DATE '2024-03-01'", "end": "DATE '2024-03-31'"})


def test_vendor_export_keys_and_rewrite(spark, source, tmp_path):
    src = str(tmp_path / "v")
    got = jobs.completed_orders_vendor_export(spark, source, output_dir=src)
    assert_same_rows(got, source, X.COMPLETED_ORDERS_VENDOR_EXPORT_SQL,
                     {"start": "DATE '2024-01-01'", "end": "DATE '2024-12-31'"})
    keys = {r[0] for r in got.select("cafeteria").distinct().collect()}
    assert "7" in keys
    with pytest.raises(ValueError):
        jobs.vendor_export_rewrite_relabel(spark, source, export_dir=src, output_dir=src + "/inner")
    out = jobs.vendor_export_rewrite_relabel(spark, source, since=date(2024, 7, 1), export_dir=src,
                                             output_dir=str(tmp_path / "named"))
    exp = got.where(F.col("created_date").isNull() | (F.col("created_date") >= date(2024, 7, 1)))
    assert out.count() == exp.count()
    assert_same_rows(out, source, X.VENDOR_EXPORT_REWRITE_RELABEL_SQL,
                     {"start": "DATE '2024-01-01'", "end": "DATE '2024-12-31'", "cutoff": "DATE '2024-07-01'"})
    names = {r["cafeteria"]: r["partition_name"] for r in out.select("cafeteria", "partition_name").distinct().collect()}
    assert names.get("7") == "Trigo Express - Montebello"
    assert names.get("3") == "RINCÓN CRIOLLO - EL ROBLE"
    if "99" in names:
        assert names["99"] == "99"


def test_column_width_profile(spark, source):
    rows = X.vendor_export_rows(read_table(spark, source, "ordenes"), date(2024, 1, 1), date(2024, 12, 31))
    assert_same_rows(X.column_width_profile(rows), source, X.COLUMN_WIDTH_PROFILE_SQL,
                     {"start": "DATE '2024-01-01'", "end": "DATE '2024-12-31'"})


def test_dominant_vendor_is_split_into_files(spark, small_dir, tmp_path):
    out = tmp_path / "v"
    X.write_by_vendor(read_table(spark, small_dir, "ordenes"), date(2024, 1, 1), date(2024, 12, 31), str(out),
                      max_rows_per_file=5)
    hot = [p for p in (out / "cafeteria=7").iterdir() if p.name.endswith(".parquet")]
    assert len(hot) > 1

"""Column readers and table shaping on small built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from comanda.functions import parsing as P
from comanda.functions.fees import fee_columns
from comanda.plans import catalog as C
from comanda.sources.tables import read_ragged


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = _one(spark, ["12.500", " 300 ", "-5", "abc", "NaN", "", None, ".5", "1,000", "100.3005", "100.3015"], P.money)
    D = Decimal
    assert got == [D("12.500"), D("300.000"), D("-5.000"), None, None, None, None, D("0.500"), None,
                   D("100.300"), D("100.302")]


def test_order_timestamp_layouts(spark):
    got = _one(spark, ["2023-10-19T12:59:40.628570", "2023-10-15 13:58:37", "27/02/2024 08:20",
                       "2024-11-05T23:30:00-05:00", "2024-13-45T25:61:00", "0000-00-00 00:00:00", "sin fecha",
                       "", None, "31/02/2024 10:00"], P.order_timestamp)
    assert got == [dt.datetime(2023, 10, 19, 12, 59, 40, 628570), dt.datetime(2023, 10, 15, 13, 58, 37),
                   dt.datetime(2024, 2, 27, 8, 20), dt.datetime(2024, 11, 5, 23, 30), None, None, None, None, None,
                   None]


def test_pickup_time(spark):
    got = _one(spark, ["9:05", "1:05 PM", "12:30 am", "13:46:00", "x", "lo antes posible", "24:00",
                       "2024-01-02T07:08:09"], P.pickup_time)
    assert got == ["09:05:00", "13:05:00", "00:30:00", "13:46:00", None, None, None, "07:08:09"]


def test_day_first_dates_and_labels(spark):
    assert _one(spark, ["05/11/2024", "5/1/2024", "31/02/2024"], P.day_first_date) == [
        dt.date(2024, 11, 5), dt.date(2024, 1, 5), None]
    assert _one(spark, [dt.date(2024, 9, 3)], P.spanish_month_label, "date") == ["Septiembre 2024"]
    assert _one(spark, ["Café Ñ-1/2_x", "a" * 40], P.safe_label) == ["Café Ñ12_x", "a" * 31]
    assert _one(spark, [True, False, None], P.takeaway_label, "boolean") == ["Para Llevar", "En Sitio", None]
    assert _one(spark, ["completada", "COMPLETADA", " Completada", "No completada", None], P.is_completed) == [
        True, True, False, False, False]


def test_fee_split_on_ties(spark):
    # Hand-made amounts chosen so that several deductions land on rounding ties.
    df = spark.createDataFrame([("100.300", "0.100"), ("10500", "500"), ("5000", None)], "m string, t string")
    cols = fee_columns(P.money("m"), P.money("t"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert rows[0]["gross_withholding"] == Decimal("1.504") and rows[0]["gross_local_tax"] == Decimal("0.502")
    assert rows[0]["vendor_net"] == Decimal("95.691") and rows[0]["platform_net"] == Decimal("0.597")
    assert rows[1]["vendor_net"] == Decimal("9550.000") and rows[1]["platform_net"] == Decimal("530.000")
    assert rows[2]["gross_net"] == Decimal("4800.000") and rows[2]["vendor_net"] is None


def test_option_records_as_json(spark):
    ing = spark.createDataFrame([("a", (Decimal("1.5"), "x"))], "id string, opciones struct<precio:decimal(18,4),ingrediente:string>")
    assert C.ingredient_options_wide(ing).first()["opciones"] == '{"precio":1.5000,"ingrediente":"x"}'


def test_ragged_records(spark, tmp_path):
    path = tmp_path / "r.json"
    path.write_text('{"a":1}\n{"b":"x"}\n')
    rows = read_ragged(spark, str(path)).collect()
    assert sorted(rows[0].asDict().keys()) == ["a", "b"]
    assert sum(r["a"] is None for r in rows) == 1 and sum(r["b"] is None for r in rows) == 1

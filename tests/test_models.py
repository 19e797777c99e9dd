"""Cancellation model, demand forecast and vendor matching: planted signals and held-out checks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from comanda.plans import models as M
from comanda.sources.schemas import ORDERS
from comanda.sources.tables import read_table


def _orders(spark, rows):
    """Builds order rows; every value here is made up for the test."""
    full = []
    for r in rows:
        base = {f.name: None for f in ORDERS.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in ORDERS.fields))
    return spark.createDataFrame(full, ORDERS)


def test_model_learns_planted_signal(spark):
    rows = []
    start = datetime(2024, 1, 1, 9, 0)
    for i in range(800):
        channel = "x" if i % 4 == 0 else "nequi"
        status = "Cancelada" if channel == "x" else "Completada"
        rows.append({"id_orden": f"o{i}", "fecha_creacion": (start + timedelta(hours=7 * i)).isoformat(),
                     "monto": "1000", "tasa": "100", "cafeteria": str(i % 3), "orden_completada": status,
                     "comprobante_pago": channel, "productos_json": "[]", "para_llevar": i % 2 == 0})
    scores, auc = M.order_cancellation_model(_orders(spark, rows), date(2024, 6, 1))
    assert auc > 0.95
    assert scores.count() == 800
    assert scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0


def test_model_runs_on_snapshot(spark, small_dir):
    scores, auc = M.order_cancellation_model(read_table(spark, small_dir, "ordenes"), date(2024, 9, 1))
    assert 0.0 <= auc <= 1.0
    assert scores.where(F.col("cancel_probability").isNull()).count() == 0


def test_forecast_repeats_weekly_pattern(spark):
    rows = []
    start = datetime(2024, 1, 1, 12, 0)
    for d in range(70):
        day = start + timedelta(days=d)
        for k in range(day.weekday() + 1):
            rows.append({"id_orden": f"{d}-{k}", "fecha_creacion": (day + timedelta(minutes=k)).isoformat(),
                         "cafeteria": "1", "orden_completada": "Completada"})
    got = M.vendor_demand_forecast(_orders(spark, rows), horizon=14).collect()
    assert len(got) == 14
    for r in got:
        assert r["forecast_orders"] == r["forecast_date"].weekday() + 1
    err = M.forecast_backtest(_orders(spark, rows), horizon=14).collect()
    assert len(err) == 1 and err[0]["forecast_mae"] == 0 and err[0]["flat_mae"] > 0


def test_backtest_errors_by_hand(spark):
    # Made-up orders: vendor 1 has one a day from 1 January, vendor 2 starts in the held-out days, vendor 3 stops before.
    days = {"1": range(20), "2": [17, 17, 19], "3": [2]}
    rows = [{"id_orden": f"{v}-{i}", "fecha_creacion": (datetime(2024, 1, 1, 9) + timedelta(days=d)).isoformat(),
             "cafeteria": v, "orden_completada": "Completada"} for v, held in days.items() for i, d in enumerate(held)]
    got = {r["vendor"]: r for r in M.forecast_backtest(_orders(spark, rows), horizon=4).collect()}
    assert {v: r["held_out_orders"] for v, r in got.items()} == {"1": 4, "2": 3, "3": 0}
    assert [got[v]["flat_mean"] for v in "123"] == [1, 0, 1 / 16]
    assert (got["1"]["forecast_mae"], got["1"]["flat_mae"], got["2"]["forecast_mae"], got["2"]["flat_mae"]) == (0, 0, 0.75, 0.75)
    assert got["3"]["flat_mae"] == 1 / 16
    assert M.forecast_backtest(_orders(spark, rows), horizon=20).isEmpty()


def test_forecast_is_no_worse_than_a_flat_mean(spark, small_dir):
    errors = M.forecast_backtest(read_table(spark, small_dir, "ordenes")).agg(F.avg("forecast_mae"), F.avg("flat_mae")).first()
    assert errors[0] <= 1.05 * errors[1]


def test_forecast_on_snapshot_covers_every_vendor(spark, small_dir):
    orders = read_table(spark, small_dir, "ordenes")
    fc = M.vendor_demand_forecast(orders)
    vendors = M.daily_completed_series(orders).select("vendor").distinct().count()
    assert fc.count() == 28 * vendors


def test_vendor_matching(spark, small_dir):
    orders = read_table(spark, small_dir, "ordenes")
    got = M.vendor_name_matching(orders, read_table(spark, small_dir, "cafeterias"))
    names = {r["raw_value"]: r["vendor_id"] for r in got.where(F.col("source") == "cafeterias.nombre").collect()}
    assert names["Rincón Criollo - El Roble"] == "3"
    assert names["Maíz Urbano - Aurora"] == "12"
    assert names["Cacao de la Abuela - Las Acacias "] == "8"
    codes = got.where(F.col("source") == "orders.cafeteria_id").collect()
    for r in codes:
        assert r["vendor_id"] is None or int(r["vendor_id"]) == int(r["raw_value"].split("-")[-1])

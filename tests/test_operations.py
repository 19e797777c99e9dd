"""Kitchen load, the sales cube and cancellation losses against their SQL and brute force."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from comanda import jobs
from comanda.plans import cancellations, cubes, kitchens, vendors
from comanda.sources.schemas import ORDER_EVENTS, ORDERS
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("snapshot", ["small_dir", "odd_dir"])
def test_reports_equal_their_sql(spark, snapshot, request):
    source = request.getfixturevalue(snapshot)
    assert assert_same_rows(jobs.kitchen_load_by_day(spark, source), source, kitchens.KITCHEN_LOAD_BY_DAY_SQL) > 0
    assert assert_same_rows(jobs.sales_cube(spark, source), source, cubes.SALES_CUBE_SQL) > 0
    losses = jobs.cancellation_losses(spark, source)
    assert assert_same_rows(losses, source, cancellations.CANCELLATION_LOSSES_SQL) > 0
    cancelled = vendors.cancellation_rate_by_vendor(read_table(spark, source, "ordenes")).agg(F.sum("cancelled")).first()[0]
    assert losses.agg(F.sum("orders")).first()[0] == cancelled


@pytest.mark.parametrize("partitions", [1, 7])
def test_kitchen_load_equals_counting_open_orders(spark, partitions):
    # Made-up orders: many start at one moment, some end as others start, some run over midnight or never end.
    start, placed = datetime(2024, 3, 1, 20), []
    for i in range(300):
        created = start + timedelta(minutes=i * 7 % 400 // 5 * 5)
        ended = None if i % 17 == 0 else created + timedelta(minutes=i % 13 * 5)
        placed.append(("1" if i % 3 else "2", created, ended))
    orders = _frame(spark, ORDERS, [
        {"id_orden": f"o{i}", "cafeteria": v, "orden_completada": "Completada", "fecha_creacion": c.isoformat(),
         "fecha_terminacion": e and e.isoformat()} for i, (v, c, e) in enumerate(placed)])
    rows = [(v, c, e) for v, c, e in placed if e and e > c]
    load = {(v, c): sum(w == v and a <= c < b for w, a, b in rows) for v, c, _ in rows}
    expected = {}
    for (vendor, day), n in Counter((v, c.date()) for v, c, _ in rows).items():
        peak, at = max((m, -at.timestamp()) for (v, at), m in load.items() if (v, at.date()) == (vendor, day))
        expected[vendor, day] = (n, peak, datetime.fromtimestamp(-at))
    got = kitchens.kitchen_load_by_day(orders, partitions).collect()
    assert {(r["vendor"], r["day"]): (r["orders"], r["peak"], r["peak_at"]) for r in got} == expected


def test_cancelled_order_counts_once_whatever_its_events(spark):
    orders = _frame(spark, ORDERS, [
        {"id_orden": o, "cafeteria": "1", "orden_completada": " Cancelada", "fecha_creacion": "2024-03-01T10:00:00", "monto": "10"}
        for o in ("a", "a", "b", "c")])
    # Made-up events: a is cancelled twice after a warning, b before it was received, c has no event.
    events = _frame(spark, ORDER_EVENTS, [
        {"id": k, "id_orden": o, "evento": e, "detalle": d, "registrado_en": f"2024-03-01T10:{m}:00"}
        for k, (o, e, d, m) in enumerate([
            ("a", "recibida", None, "01"), ("a", "demora", "x", "05"), ("a", "Cancelada ", " Sin Stock", "11"),
            ("a", "cancelada", "otra", "30"), ("b", "cancelada", " ", "02"), ("b", "recibida", None, "03")])])
    got = {r["reason"]: (r["orders"], int(r["lost_gross"]), r["warned"], r["mean_minutes"])
           for r in cancellations.cancellation_losses(orders, events).collect()}
    assert got == {"sin stock": (1, 10, 1, 10.0), None: (2, 20, 0, None)}


def test_no_orders_give_no_rows(spark, small_dir):
    none = read_table(spark, small_dir, "ordenes").where("false")
    institutions, events = read_table(spark, small_dir, "instituciones"), read_table(spark, small_dir, "eventos_orden")
    assert cubes.sales_cube(none, institutions).isEmpty()
    assert kitchens.kitchen_load_by_day(none).isEmpty()
    assert cancellations.cancellation_losses(none, events).isEmpty()

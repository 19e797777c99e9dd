"""Jobs run again over changed orders: nothing of the earlier result may pass for the new one."""

import json
from datetime import date

import pytest

from comanda import jobs
from comanda.operators.orders import distinct_orders
from comanda.plans import exports as X
from comanda.plans import orders as O
from comanda.plans import reports as R
from comanda.sources.schemas import ORDERS
from comanda.streaming import orders as ST


def _orders(spark, *rows):
    """Orders made up for the test; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in ORDERS.fields) for r in rows], ORDERS)


def _order(n, day="2024-10-03", **more):
    return {"id_orden": f"o{n}", "fecha_creacion": f"{day}T10:00:00", "orden_completada": "Completada",
            "cafeteria": "1", "monto": "1000", "tasa": "0"} | more


def test_empty_export_is_not_the_older_one(spark, tmp_path):
    orders, out = _orders(spark, _order(1)), str(tmp_path / "range")
    assert X.write_date_range(orders, date(2024, 1, 1), date(2024, 12, 31), out).count() == 1
    assert X.write_date_range(orders, date(2020, 1, 1), date(2020, 12, 31), out).count() == 0
    assert X.write_by_month(orders, date(2025, 1, 1), out).count() == 0
    assert X.write_by_vendor(orders, date(2020, 1, 1), date(2020, 12, 31), out).count() == 0


def test_hourly_counts_survive_a_restart_and_count_orders_completed_later(spark, tmp_path):
    source = str(tmp_path / "orders")
    rows = [_order(1, orden_completada="Pendiente"), _order(1), _order(2, "2024-01-03"), _order(3, "2024-12-03")]
    for row in rows:
        _orders(spark, row).coalesce(1).write.mode("append").parquet(source)
    runs = [sorted(map(tuple, ST.streaming_hourly_orders(spark, source, str(tmp_path / "work"), 1).collect()))
            for _ in range(2)]
    assert runs[0] == runs[1] and sum(r[2] for r in runs[0]) == 3


def test_rows_that_differ_only_in_an_unused_column_count_apart(spark):
    orders = _orders(spark, _order(1), _order(1), _order(1, observacion=""), _order(1, observacion="x"))
    assert distinct_orders(orders, "fecha_creacion").count() == distinct_orders(orders).count() == 3
    plan = R.daily_orders(orders)._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange hashpartitioning(id_orden" in line)
    assert "_others" in exchange and "productos_json" not in exchange


@pytest.mark.parametrize("text, items", [
    ('[{"producto":"té"}]', 1), ('{"producto":"té"}', 1), ('\n {"producto":"té"}', 1), ("[]", 0),
    ('[{"producto":"té"}] zz', 0), ('[{"producto":"té"}]]', 0), ('{"producto":"té"},{"producto":"té"}', 0),
    ("[{'producto':'té'}]", 0), (None, 0),
])
def test_only_whole_json_gives_items(spark, text, items):
    assert O.order_lines(_orders(spark, _order(1, productos_json=text))).count() == items


def test_report_form_writes_items_as_records(spark):
    row = O.normalize_orders(_orders(spark, _order(
        1, productos_json='[ {"producto": "té", "cantidad": 2} ]', observacion='{"a": [1, 2]}'))).first()
    assert json.loads(row["productos_json"]) == [{"producto": "té", "cantidad": 2}]
    assert row["observacion"] == '{"a":[1,2]}' and row["monto"] == 1000


def test_search_sorts_tables_without_orders(spark, small_dir):
    assert jobs.table_search_page(spark, small_dir, table="cafeterias", term=None).count() == 10

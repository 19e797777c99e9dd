"""Payout statements, price audit, percentiles and document restore against SQL, files and made-up rows."""

import os

import pytest

from comanda import jobs
from comanda.plans import prices as P
from comanda.plans import statements as SM
from comanda.plans import vendors as V
from comanda.sources import documents as D
from comanda.sources.schemas import INGREDIENTS, ORDERS, PRODUCTS, TABLE_SCHEMAS
from comanda.sources.tables import read_table
from tests.compare import assert_same_rows


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("snapshot", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (jobs.vendor_payout_statement, SM.VENDOR_PAYOUT_STATEMENT_SQL),
    (jobs.item_price_audit, P.ITEM_PRICE_AUDIT_SQL),
    (jobs.fulfilment_time_percentiles, V.FULFILMENT_TIME_PERCENTILES_SQL),
    (jobs.document_export_restore, D.FIELD_COUNTS_SQL),
])
def test_jobs_equal_their_sql(spark, snapshot, job, sql, request):
    source = request.getfixturevalue(snapshot)
    assert assert_same_rows(job(spark, source), source, sql) > 0


def test_a_line_counts_once_however_often_its_product_is_listed(spark):
    products = _frame(spark, PRODUCTS, [  # made up, as are the orders
        {"id": str(i), "cafeteria": v, "nombre": n, "precio_unitario": p} for i, (v, n, p) in enumerate([
            ("1", "Té  Verde ", "1000"), ("1", "té verde", "1200"), ("1", "TÉ VERDE", "gratis"), ("1", "Te verde", "5"), ("2", "té verde", "1")])])
    items = [{"cantidad": 2, "precioUnitario": 900}, {"cantidad": 3, "precioUnitario": "1250.5"}, {"precioUnitario": 1100}, {"cantidad": 4}]
    text = "[" + ",".join('{"producto": " té verde"' + "".join(f', "{k}": "{v}"' for k, v in i.items()) + "}" for i in items) + "]"
    orders = _frame(spark, ORDERS, [{"id_orden": "a", "cafeteria": "1", "orden_completada": "completada", "productos_json": text}])
    row = P.item_price_audit(orders, products).collect()
    assert [tuple(map(str, r)) for r in row] == [("1", "té verde", "1000.000", "1200.000", "4", "1", "1", "1", "200.000", "151.500")]


def test_tables_come_back_whole(spark, odd_dir, tmp_path):
    D.export_tables(spark, odd_dir, str(tmp_path / "export"))
    D.restore_tables(spark, str(tmp_path / "export"), str(tmp_path / "back"))
    for name, schema in TABLE_SCHEMAS.items():
        want, got = read_table(spark, odd_dir, name), spark.read.parquet(str(tmp_path / "back" / f"{name}.parquet"))
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schema]
        assert got.count() == want.count() and want.exceptAll(got).isEmpty()


def test_items_keep_what_text_and_lists_hold(spark, tmp_path):
    from decimal import Decimal
    rows = [  # made-up values that a careless reader would change
        ("07", "", " a \n\r \"b\\ ", None, [(Decimal("1.5000"), None), None, (None, None), (Decimal("0.0005"), "ñ")]),
        ("07", "", " a \n\r \"b\\ ", None, []), ("1e3", "null", "true", False, None), (None, None, None, None, None)]
    table = spark.createDataFrame([*rows, rows[-1]], INGREDIENTS)
    D.write_items(table, str(tmp_path / "items.json"))
    back = D.read_items(spark, str(tmp_path / "items.json"), INGREDIENTS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    D.write_items(table.where("false"), str(tmp_path / "none.json"))
    none = D.field_counts(D.read_items(spark, str(tmp_path / "none.json"), INGREDIENTS), "t").collect()
    assert len(none) == 5 and all(r["items"] == r["present"] == 0 for r in none)

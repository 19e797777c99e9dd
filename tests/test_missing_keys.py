"""Orders whose vendor or customer is missing or empty, and long chains of customers. All rows are made up for the test."""

from datetime import date

from comanda.plans import catalog as C
from comanda.plans import customers as CU
from comanda.plans import exports as X
from comanda.plans import models as M
from comanda.sources.schemas import ORDERS


def _orders(spark, *rows):
    """Completed orders of one day; columns that a row doesn't name are null."""
    base = {"fecha_creacion": "2024-10-03T10:00:00", "orden_completada": "Completada"}
    full = [base | {"id_orden": f"o{n}"} | row for n, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in ORDERS.fields) for r in full], ORDERS)


def test_vendor_export_keeps_an_empty_vendor_id(spark, tmp_path):
    orders = _orders(spark, {"cafeteria": ""}, {"cafeteria": "07"}, {"cafeteria": None})
    back = X.write_by_vendor(orders, date(2024, 10, 1), date(2024, 10, 31), str(tmp_path / "out"))
    assert {(r["id_orden"], r["cafeteria"]) for r in back.collect()} == {("o0", ""), ("o1", "07")}


def test_orders_without_vendor_are_matched_by_institution(spark):
    vendors = spark.createDataFrame(
        [("1", "Maíz - Aurora", "2024-01-01"), ("2", "Trigo - Los Almendros", "2024-01-01"), ("3", "Cacao - Los Almendros", "2024-01-01")],
        "id string, nombre string, fecha_registro string")
    orders = _orders(spark, {"institucion": "Colegio AURORA"}, {"institucion": "Colegio Aurora"}, {"institucion": "Colegio Aurora"},
                     {"institucion": "Liceo los Almendros"}, {"institucion": "Instituto Central"}, {},
                     {"institucion": "Colegio Aurora", "cafeteria": "2"}, {"institucion": "Colegio Aurora", "cafeteria_id": "caf-02"})
    got = M.vendor_name_matching(orders, vendors).where("source = 'orders.institucion'").collect()
    assert {(r["raw_value"], r["vendor_id"], r["method"], r["orders"]) for r in got} == {
        ("Colegio AURORA", "1", "site", 1), ("Colegio Aurora", "1", "site", 2),
        ("Liceo los Almendros", None, "ambiguous_site", 1), ("Instituto Central", None, None, 1), (None, None, None, 1)}


def test_orphans_count_missing_and_empty_documents(spark):
    orders = _orders(spark, {"documento_cliente": " 5 "}, {"documento_cliente": "5"}, {"documento_cliente": "6"}, {"documento_cliente": ""}, {})
    users = spark.createDataFrame([("5",), ("5 ",), ("",), (None,)], "documento string")
    assert [tuple(r) for r in CU.orphan_customer_orders(orders, users).collect()] == [("2024-10", 5, 3)]


def test_a_long_chain_of_customers_is_one_person(spark):
    rows = [(f"d{k + step:02d}", f"30000000{k:02d}") for k in range(24) for step in (0, 1)]
    orders = spark.createDataFrame(rows, "documento_cliente string, celular_cliente string")
    users = spark.createDataFrame([], "documento string, celular string")
    got = CU.customer_identity_resolution(orders, users).collect()
    assert {tuple(r) for r in got} == {(f"d{k:02d}", "d00", 25) for k in range(25)}


def test_option_counts_without_any_option_list(spark):
    ingredients = spark.createDataFrame([("1", None)], "id string, opciones array<struct<precio: double, ingrediente: string>>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert C.option_fill_counts(ingredients).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

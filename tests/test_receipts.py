"""Late orders and outstanding payouts against their SQL, a brute-force version and the settlement."""

from datetime import datetime, timedelta

import pytest

from comanda.plans import receipts as RC
from comanda.sources.schemas import ORDER_EVENTS, ORDERS, PAYOUTS
from comanda.sources.tables import read_table


def _tables(spark, source):
    return [read_table(spark, source, name) for name in ("ordenes", "eventos_orden", "pagos")]


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("partitions", [1, 5])
def test_late_orders_equal_comparing_all_pairs(spark, partitions):
    # Made-up orders: several are received at one time, some late, some never, and some lack a date or vendor.
    start, placed = datetime(2024, 3, 1), []
    for i in range(200):
        created = None if i % 23 == 0 else start + timedelta(hours=i * 5 % 700)
        received = None if i % 19 == 0 else start + timedelta(hours=i // 4 * 16)
        placed.append((f"o{i}", [None, "1", "2", "07"][i % 4], created, received))
    orders = _frame(spark, ORDERS, [{"id_orden": o, "cafeteria": v, "fecha_creacion": c and c.isoformat()} for o, v, c, _ in placed])
    events = _frame(spark, ORDER_EVENTS, [
        {"id_orden": o, "evento": " Recibida", "registrado_en": (r + timedelta(days=days)).isoformat()}
        for o, _, _, r in placed if r for days in (0, 3)])
    want = {}
    for _, vendor, created, received in placed:
        if vendor and created:
            earlier = [c for _, _, c, r in placed if c and r and received and r < received]
            lag = max(earlier, default=created) - created
            row = want.setdefault((vendor, f"{created:%Y-%m}"), [0, 0, 0, None])
            row[0] += 1
            row[2] += received is None
            if lag > timedelta(days=1):
                row[1], row[3] = row[1] + 1, max(row[3] or 0, lag.total_seconds() / 60)
    got = RC.late_order_report(orders, events, partitions).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == want


def test_only_payouts_that_went_through_settle(spark):
    order = {"cafeteria": "7", "fecha_creacion": "2024-05-03T10:00:00", "orden_completada": "Completada", "monto": "1000", "tasa": "0"}
    orders = _frame(spark, ORDERS, [order | {"id_orden": o} for o in "abc"])  # made up, as are their events
    events = _frame(spark, ORDER_EVENTS, [
        {"id_orden": "a", "evento": "recibida", "registrado_en": "2024-06-05T23:00:00"},
        {"id_orden": "b", "evento": "recibida", "registrado_en": "2024-06-06 00:00:00"}])
    tries = [{"estado": "rechazado", "fecha_pago": "2024-06-09"}, {"estado": "Pagado ", "fecha_pago": "05/06/2024"},
             {"estado": "PAGADO", "fecha_pago": "pronto"}, {"estado": "programado"}]
    payouts = _frame(spark, PAYOUTS, [t | {"cafeteria": "7", "periodo": "2024-05"} for t in tries])
    row = RC.settlement_outstanding(orders, events, payouts).first()
    assert (str(row["payout_date"]), row["settled_orders"], row["outstanding_orders"]) == ("2024-06-05", 2, 1)
    unpaid = RC.settlement_outstanding(orders, events, payouts.where("estado = 'programado'")).first()
    assert unpaid["payout_date"] is None and unpaid["settled_net"] == 0 and unpaid["outstanding_orders"] == 3

"""Order-level tables: the fee split, typed times, line items, de-duplication and the report form.

None of these shuffles except the de-duplications; the line-item table is a
map-side explode of each order's own item list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import (
    COMPLETED_SQL, fee_select_sql, money_sql, order_timestamp_sql,
)
from comanda.functions.fees import DEFAULT_RATES, FEE_COLUMNS, FeeRates
from comanda.functions.items import compact_list, item_fields, item_record, item_texts, parsed_with_mark
from comanda.functions.parsing import MONEY_TYPE, day_label, pickup_time
from comanda.operators.orders import (
    completed, completed_distinct, distinct_orders, with_fees, with_times,
)
from comanda.sources.schemas import ORDER_COLUMNS

# The 33 columns of the order report, in report order.
REPORT_COLUMNS = [
    "id_orden", "documento_cliente", "nombre_cliente", "fecha_creacion_str", "hora_creacion", "monto",
] + FEE_COLUMNS + [
    "tasa", "cafeteria", "orden_completada", "hora_recogida_str", "productos_json", "para_llevar", "institucion",
    "fecha_terminacion_str", "celular_cliente", "comprobante_pago", "observacion", "cafeteria_id",
]


def order_fees(orders: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Each order row (repeats kept) with its gross, fee and the 15-way split, in exact decimals."""
    typed = with_fees(orders, rates)
    return typed.select(
        "id_orden", F.col("monto_value").alias("monto"), F.col("tasa_value").alias("tasa"), *FEE_COLUMNS
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    """The raw rows of completed orders, repeats kept."""
    return completed(orders).select(*ORDER_COLUMNS)


def order_lines(orders: DataFrame, rates: FeeRates = DEFAULT_RATES, carry: list[str] | None = None) -> DataFrame:
    """One row per line item of each completed order (exact repeats of an order once).

    ``line_no`` is the item's 1-based place in its list; null elements give no line,
    unreadable lists give none at all. Each line repeats its order's customer, date,
    gross, product value and vendor net, so those must never be summed over lines.
    ``carry`` names further order columns to repeat on every line.
    """
    carry = carry or []
    base = with_fees(with_times(completed_distinct(
        orders, "nombre_cliente", "fecha_creacion", "monto", "tasa", "productos_json", *carry)), rates)
    exploded = base.select(
        "id_orden", "nombre_cliente", "created_date",
        F.col("monto_value").alias("monto"), "product_value", "vendor_net", *carry,
        F.posexplode(item_texts("productos_json")).alias("pos", "element"),
    ).where(F.col("element").isNotNull())
    fields = item_fields(item_record(F.col("element")))
    return exploded.select(
        "id_orden",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "nombre_cliente",
        fields["producto"].alias("producto"),
        fields["cantidad"].alias("cantidad"),
        fields["precio_unitario"].alias("precio_unitario"),
        fields["precio_total"].alias("precio_total"),
        "created_date", "monto", "product_value", "vendor_net", *carry,
    )


def orders_dedup(orders: DataFrame) -> DataFrame:
    """One row per order id, with ``n_copies``, the number of rows captured for it.

    Where the copies differ, the row with a completion time wins, then the greatest
    row compared column by column as text. A two-phase ``max_by`` aggregate: the
    copies of one id are combined in each task before the shuffle.
    """
    text = [x for c in ORDER_COLUMNS for x in (F.col(c).isNotNull(), F.coalesce(F.col(c).cast("string"), F.lit("")))]
    rank = F.struct(F.col("fecha_terminacion").isNotNull(), *text)
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    picked = orders.groupBy("id_orden").agg(F.max_by(row, rank).alias("r"), F.count(F.lit(1)).alias("n_copies"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in ORDER_COLUMNS], "n_copies")


def normalize_orders(orders: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Raw orders (exact repeats once) in the 33-column report form, newest first.

    Dates and times get display forms (``dd/MM/yyyy``, ``HH:mm:ss``), amounts are
    exact decimals with the fee split, and the item list and notes that hold JSON are
    written anew as compact JSON (unreadable ones stay as written).
    """
    # Sort on the three keys first and derive the wide report columns afterwards:
    # the sort's sampling pass then evaluates only the keys, and the fee split and
    # JSON work run once per row, after the shuffle. A projection keeps row order.
    keyed = with_times(distinct_orders(orders)).withColumn("_pickup", pickup_time("hora_recogida"))
    ordered = keyed.orderBy(F.desc_nulls_last("created_at"), F.desc_nulls_last("_pickup"), "id_orden")
    typed = with_fees(ordered, rates).withColumn("_items", parsed_with_mark(F.col("productos_json")))
    notes = F.when(F.col("observacion").rlike(r"^\s*[\[{]"), F.to_json(F.try_parse_json("observacion")))
    return typed.withColumns({
        "fecha_creacion_str": day_label("created_date"),
        "hora_creacion": F.date_format("created_at", "HH:mm:ss"),
        "fecha_terminacion_str": day_label(F.to_date("completed_at")),
        "hora_recogida_str": F.col("_pickup"),
        "monto": F.col("monto_value"),
        "tasa": F.col("tasa_value"),
        "productos_json": F.coalesce(compact_list("productos_json", F.col("_items")), F.col("productos_json")),
        "observacion": F.coalesce(notes, F.col("observacion")),
    }).select(*REPORT_COLUMNS)


ORDER_FEES_SQL = f"""
SELECT id_orden, m AS monto, t AS tasa, {fee_select_sql()}
FROM (SELECT id_orden, {money_sql('monto')} AS m, {money_sql('tasa')} AS t FROM ordenes)
"""

COMPLETED_ORDERS_SQL = f"SELECT * FROM ordenes WHERE {COMPLETED_SQL}"

PICKUP_TIME_SQL = (
    "COALESCE("
    "CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?') THEN "
    "CASE WHEN CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INT) BETWEEN 0 AND 23 "
    "AND CAST(regexp_extract({c}, ':([0-9]{{2}})', 1) AS INT) BETWEEN 0 AND 59 "
    "AND COALESCE(TRY_CAST(regexp_extract({c}, ':[0-9]{{2}}:([0-9]{{2}})', 1) AS INT), 0) BETWEEN 0 AND 59 "
    "THEN printf('%02d:%02d:%02d', CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INT), "
    "CAST(regexp_extract({c}, ':([0-9]{{2}})', 1) AS INT), "
    "COALESCE(TRY_CAST(regexp_extract({c}, ':[0-9]{{2}}:([0-9]{{2}})', 1) AS INT), 0)) END END, "
    "CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-9]{{2}})\\s*([AaPp][Mm])') THEN "
    "CASE WHEN CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INT) BETWEEN 1 AND 12 "
    "AND CAST(regexp_extract({c}, ':([0-9]{{2}})', 1) AS INT) BETWEEN 0 AND 59 "
    "THEN printf('%02d:%02d:00', CAST(regexp_extract({c}, '^([0-9]{{1,2}})', 1) AS INT) % 12 "
    "+ CASE WHEN upper(regexp_extract({c}, '([AaPp][Mm])$', 1)) = 'PM' THEN 12 ELSE 0 END, "
    "CAST(regexp_extract({c}, ':([0-9]{{2}})', 1) AS INT)) END END, "
    "strftime(" + order_timestamp_sql("{c}") + ", '%H:%M:%S'))"
).replace("{{", "{").replace("}}", "}")

ORDER_TIMESTAMPS_SQL = f"""
SELECT id_orden, created_at, completed_at, CAST(created_at AS DATE) AS created_date,
       CAST(hour(created_at) AS INT) AS created_hour,
       {PICKUP_TIME_SQL.replace('{c}', 'hora_recogida')} AS pickup_time,
       strftime(CAST(created_at AS DATE), '%d/%m/%Y') AS created_label
FROM (SELECT *, {order_timestamp_sql('fecha_creacion')} AS created_at,
             {order_timestamp_sql('fecha_terminacion')} AS completed_at FROM ordenes)
"""

# Item lists as DuckDB JSON: a lone record is wrapped into a list of one; invalid text gives no items.
ORDER_ITEMS_SQL = f"""
WITH o AS (
  SELECT *, {fee_select_sql()},
         CASE WHEN ltrim(productos_json) LIKE '{{%' THEN '[' || productos_json || ']' ELSE productos_json END AS js
  FROM (SELECT d.*, {money_sql('monto')} AS m, {money_sql('tasa')} AS t,
               CAST({order_timestamp_sql('fecha_creacion')} AS DATE) AS created_date
        FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL}) d)
),
arr AS (
  SELECT *, CASE WHEN json_valid(js) AND json_type(TRY_CAST(js AS JSON)) = 'ARRAY' THEN TRY_CAST(js AS JSON) END AS items
  FROM o
),
el AS (
  SELECT *, json_extract(items, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM arr WHERE items IS NOT NULL)
)
SELECT id_orden, CAST(pos + 1 AS INT) AS line_no, nombre_cliente,
       COALESCE(json_extract_string(e, '$.producto'), '') AS producto,
       COALESCE(TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.cantidad')), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN trim(json_extract_string(e, '$.cantidad')) END AS DECIMAL(38,20))) AS BIGINT), 0) AS cantidad_raw,
       COALESCE({money_sql("json_extract_string(e, '$.precioUnitario')")}, 0) AS precio_unitario,
       COALESCE({money_sql("json_extract_string(e, '$.precioTotal')")}, 0) AS precio_total,
       created_date, m AS monto, product_value, vendor_net, cafeteria
FROM el WHERE json_type(e) <> 'NULL'
"""

ORDER_LINES_SQL = f"""
SELECT id_orden, line_no, nombre_cliente, producto,
       CAST(cantidad_raw AS BIGINT) AS cantidad, precio_unitario, precio_total,
       created_date, monto, product_value, vendor_net
FROM ({ORDER_ITEMS_SQL})
"""

ORDERS_DEDUP_SQL = f"""
SELECT r.*, n_copies FROM (
  SELECT id_orden,
         arg_max(o, (fecha_terminacion IS NOT NULL, {", ".join(
             f"{c} IS NOT NULL, COALESCE(CAST({c} AS VARCHAR), '')" for c in ORDER_COLUMNS)})) AS r,
         count(*) AS n_copies
  FROM ordenes o GROUP BY id_orden
)
"""

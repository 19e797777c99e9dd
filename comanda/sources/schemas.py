"""Declared schemas of the seven raw snapshot tables.

Every field is nullable and, except for a few flags and the ingredient options,
loosely typed text: the readers in :mod:`comanda.functions.parsing` type them at
the point of use. Reading with a declared schema skips inference and gives a
declared column that a snapshot lacks as null.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ORDERS = T.StructType(
    _text(
        "id_orden", "documento_cliente", "nombre_cliente", "celular_cliente",
        "fecha_creacion", "fecha_terminacion", "hora_recogida", "monto", "tasa",
        "cafeteria", "cafeteria_id", "orden_completada", "productos_json",
    )
    + [T.StructField("para_llevar", T.BooleanType(), True)]
    + _text("institucion", "comprobante_pago", "observacion")
)

APP_USERS = T.StructType(
    _text("id", "documento", "nombre", "email", "celular", "institucion", "fecha_registro", "saldo")
)

VENDORS = T.StructType(
    _text("id", "nombre", "nit", "fecha_registro") + [T.StructField("activa", T.BooleanType(), True)]
)

PRODUCTS = T.StructType(
    _text("id", "nombre", "cafeteria", "categoria", "precio_unitario", "cantidad_disponible", "descripcion")
)

OPTION = T.StructType(
    [T.StructField("precio", T.DecimalType(18, 4), True), T.StructField("ingrediente", T.StringType(), True)]
)

INGREDIENTS = T.StructType(
    _text("id", "producto_id", "nombre")
    + [
        T.StructField("obligatorio", T.BooleanType(), True),
        T.StructField("opciones", T.ArrayType(OPTION, True), True),
    ]
)

INSTITUTIONS = T.StructType(
    _text("id", "nombre", "ciudad") + [T.StructField("is_active", T.BooleanType(), True)] + _text("direccion")
)

STAFF_USERS = T.StructType(_text("id", "nombre", "email", "rol", "cafeteria", "fecha_registro"))

# Logical table name -> declared schema, in the order a nightly run reads them.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ordenes": ORDERS,
    "usuarios_app": APP_USERS,
    "cafeterias": VENDORS,
    "productos": PRODUCTS,
    "ingredientes": INGREDIENTS,
    "instituciones": INSTITUTIONS,
    "usuarios": STAFF_USERS,
}

# What happened to orders, in the order it was logged, and payouts to vendors for a month's orders.
ORDER_EVENTS = T.StructType(
    [T.StructField("id", T.LongType(), True)] + _text("id_orden", "evento", "registrado_en", "detalle")
)
PAYOUTS = T.StructType(
    [T.StructField("id", T.LongType(), True)] + _text("cafeteria", "periodo", "fecha_pago", "estado", "referencia")
)
LOG_SCHEMAS: dict[str, T.StructType] = {"eventos_orden": ORDER_EVENTS, "pagos": PAYOUTS}

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

"""Order-level building blocks shared by every report.

The export that produces the order snapshot sometimes captures an order twice;
reports count such exact repeats once (:func:`distinct_orders`). Filters run
before the de-duplication so the shuffle carries only the rows a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.fees import FeeRates, DEFAULT_RATES, fee_columns
from comanda.functions.parsing import (
    day_label, is_completed, money, order_timestamp, pickup_time,
)
from comanda.sources.schemas import ORDER_COLUMNS
from comanda.sources.sinks import materialize

_ONCE = "rows_occur_once"


def completed(orders: DataFrame, status: str = "orden_completada") -> DataFrame:
    """Orders whose status is ``completada`` in any letter case (untrimmed; null fails)."""
    return orders.where(is_completed(status))


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Collapses rows repeated in every column into one; keeps ``id_orden`` and ``columns`` (all by default).

    The other columns take part as one digest, so long notes and item lists that a
    report doesn't need never enter the shuffle. The shuffle is hashed on whole rows, so
    no single order, vendor or customer concentrates in one task. Rows from
    :func:`stored_once` are taken as they are.
    """
    once = orders.schema["id_orden"].metadata.get(_ONCE, False)
    if not columns:
        return orders if once else orders.dropDuplicates()
    kept = [c for c in orders.columns if c == "id_orden" or c in columns]
    if once:
        return orders.select(*kept)
    others = [c for c in orders.columns if c not in kept]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*others)), 256))  # JSON leaves nulls out, so they differ from ''
    return orders.select(*kept, digest.alias("_others")).dropDuplicates().drop("_others")


def stored_once(orders: DataFrame) -> DataFrame:
    """``orders`` without exact repeats, stored and marked, so that no report looks for repeats again.

    For runs that make many reports from one snapshot. The mark is metadata of ``id_orden``
    and holds while rows are only filtered, so don't union the result with other orders.
    """
    order_id = F.col("id_orden").alias("id_orden", metadata={_ONCE: True})
    return materialize(orders.dropDuplicates().withColumn("id_orden", order_id), "distinct-orders")


def completed_distinct(orders: DataFrame, *columns: str) -> DataFrame:
    """Completed orders with exact repeats counted once, as :func:`distinct_orders` gives them."""
    return distinct_orders(completed(orders), *columns)


def with_amounts(orders: DataFrame) -> DataFrame:
    """Adds ``monto_value`` and ``tasa_value``: the gross and service fee as decimal(18,3)."""
    return orders.withColumns({"monto_value": money("monto"), "tasa_value": money("tasa")})


def with_fees(orders: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Adds the typed amounts and the 15 per-order fee columns."""
    typed = with_amounts(orders)
    return typed.withColumns(fee_columns(F.col("monto_value"), F.col("tasa_value"), rates))


def with_times(orders: DataFrame) -> DataFrame:
    """Adds typed times: ``created_at``, ``created_date``, ``created_hour`` and, where its text is there, ``completed_at``."""
    sources = {"created_at": "fecha_creacion", "completed_at": "fecha_terminacion"}
    return (
        orders.withColumns({name: order_timestamp(c) for name, c in sources.items() if c in orders.columns})
        .withColumns({
            "created_date": F.to_date("created_at"),
            "created_hour": F.hour("created_at"),
        })
    )


def order_timestamps(orders: DataFrame) -> DataFrame:
    """Each order's creation, completion and pickup times, typed and in display form."""
    return with_times(orders).select(
        "id_orden",
        "created_at",
        "completed_at",
        "created_date",
        F.col("created_hour").cast("int").alias("created_hour"),
        pickup_time("hora_recogida").alias("pickup_time"),
        day_label("created_date").alias("created_label"),
    )


def with_vendor(orders: DataFrame) -> DataFrame:
    """Adds ``vendor``: the raw vendor id text; rows without one are dropped."""
    return orders.withColumn("vendor", F.col("cafeteria")).where(F.col("vendor").isNotNull())


def in_month(date_col: str, as_of) -> F.Column:
    """The date lies in ``as_of``'s calendar month, days after ``as_of`` included."""
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    return (F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1))


def in_previous_month(date_col: str, as_of) -> F.Column:
    """The date lies in the calendar month before ``as_of``'s."""
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    return (F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1))


def raw_columns(df: DataFrame) -> list[str]:
    """The raw order columns present in ``df``, in snapshot order."""
    return [c for c in ORDER_COLUMNS if c in df.columns]

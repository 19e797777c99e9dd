"""Data quality: how readable the raw order snapshot is, and validated ingestion.

Both reports are single aggregates over the whole table (one conditional count
per column, combined map-side), then unpivoted to one row per column or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import money_sql, order_timestamp_sql
from comanda.functions.parsing import money, order_timestamp, pickup_time
from comanda.plans.orders import PICKUP_TIME_SQL
from comanda.sources.schemas import ORDER_COLUMNS, TABLE_SCHEMAS
from comanda.sources.sinks import write_dataset
from comanda.sources.tables import read_table

def _readers() -> dict[str, F.Column]:
    """For each column with an intended type, whether a cell reads as that type."""
    return {
        "monto": money("monto").isNotNull(),
        "tasa": money("tasa").isNotNull(),
        "fecha_creacion": order_timestamp("fecha_creacion").isNotNull(),
        "fecha_terminacion": order_timestamp("fecha_terminacion").isNotNull(),
        "hora_recogida": pickup_time("hora_recogida").isNotNull(),
        "productos_json": F.try_parse_json("productos_json").isNotNull(),
    }


def order_quality_profile(orders: DataFrame) -> DataFrame:
    """Per raw order column: rows, null cells, blank cells and non-blank cells that fail their reading."""
    readers = _readers()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in ORDER_COLUMNS:
        text = F.col(c).cast("string")
        blank = text.rlike(r"^\s*$")
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.coalesce(blank, F.lit(False))).alias(f"{c}__blanks"))
        bad = F.col(c).isNotNull() & ~blank & ~readers[c] if c in readers else F.lit(False)
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"{c}__unreadable"))
    wide = orders.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__unreadable`" for c in ORDER_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(ORDER_COLUMNS)}, {stacked}) AS (column_name, nulls, blanks, unreadable)", "_rows AS rows"
    ).select("column_name", "rows", "nulls", "blanks", "unreadable")


def bad_order_rows(orders: DataFrame) -> F.Column:
    """An order row is bad when its gross cannot be read or its creation time gives nothing."""
    return money("monto").isNull() | order_timestamp("fecha_creacion").isNull()


def snapshot_ingest_validate(spark: SparkSession, source_dir: str, quarantine_path: str) -> DataFrame:
    """Reads the seven snapshot tables with declared schemas, registers each as a temp view,
    writes bad order rows unchanged to ``quarantine_path`` and returns row counts per table.
    """
    counts = []
    for name in TABLE_SCHEMAS:
        df = read_table(spark, source_dir, name)
        df.createOrReplaceTempView(name)
        if name == "ordenes":
            # The rows are tested once, while writing; both counts then come from
            # Parquet metadata (a count reads no column data).
            write_dataset(df.where(bad_order_rows(df)), quarantine_path)
            quarantined = spark.read.schema(df.schema).parquet(quarantine_path).count()
            counts.append((name, df.count(), quarantined))
        else:
            counts.append((name, df.count(), 0))
    rows = [(t, n, n - q, q) for t, n, q in counts]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_valid bigint, rows_quarantined bigint"
    )


def _profile_sql() -> str:
    readers = {
        "monto": money_sql("monto") + " IS NOT NULL",
        "tasa": money_sql("tasa") + " IS NOT NULL",
        "fecha_creacion": order_timestamp_sql("fecha_creacion") + " IS NOT NULL",
        "fecha_terminacion": order_timestamp_sql("fecha_terminacion") + " IS NOT NULL",
        "hora_recogida": PICKUP_TIME_SQL.replace("{c}", "hora_recogida") + " IS NOT NULL",
        "productos_json": "json_valid(productos_json)",
    }
    parts = []
    for c in ORDER_COLUMNS:
        blank = f"regexp_full_match(CAST({c} AS VARCHAR), '\\s*')"
        bad = f"{c} IS NOT NULL AND NOT {blank} AND NOT ({readers[c]})" if c in readers else "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE COALESCE({blank}, false)) AS blanks, "
            f"count(*) FILTER (WHERE COALESCE({bad}, false)) AS unreadable FROM ordenes"
        )
    return "\nUNION ALL\n".join(parts)


ORDER_QUALITY_PROFILE_SQL = _profile_sql()

SNAPSHOT_INGEST_VALIDATE_SQL = f"""
SELECT 'ordenes' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ({money_sql('monto')} IS NULL OR {order_timestamp_sql('fecha_creacion')} IS NULL) AS bad FROM ordenes)
UNION ALL SELECT 'usuarios_app', count(*), count(*), 0 FROM usuarios_app
UNION ALL SELECT 'cafeterias', count(*), count(*), 0 FROM cafeterias
UNION ALL SELECT 'productos', count(*), count(*), 0 FROM productos
UNION ALL SELECT 'ingredientes', count(*), count(*), 0 FROM ingredientes
UNION ALL SELECT 'instituciones', count(*), count(*), 0 FROM instituciones
UNION ALL SELECT 'usuarios', count(*), count(*), 0 FROM usuarios
"""

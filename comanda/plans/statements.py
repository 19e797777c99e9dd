"""Payout statements: for every vendor one file with all its months, ready to send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.fees import DEFAULT_RATES, SETTLEMENT_MEASURES, FeeRates
from comanda.operators.frames import report_headings
from comanda.operators.lookups import latest_vendor_names, sized_for_broadcast
from comanda.plans.receipts import PAYOUT_DATES_SQL, payout_dates
from comanda.plans.settlement import VENDOR_SETTLEMENT_HISTORY_SQL, counted_settlement_history
from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL, order_timestamp_sql
from comanda.sources.sinks import current_run, finish_run, read_dataset, start_run, write_dataset

STATEMENT = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("period", "vendor", "vendor_name")]
    + [T.StructField("orders", T.LongType()), T.StructField("payout_date", T.DateType())]
    + [T.StructField(c, T.DecimalType(28, 3)) for c in SETTLEMENT_MEASURES]
)
FOLDER = "vendor_id"  # names the folders; the files have the id as a column too
# White space in names is theirs. Without a name or payout date the cell is empty.
CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"'}


def vendor_statements(orders: DataFrame, vendors: DataFrame, payouts: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """The settlement history with the vendor's latest name, its orders, and the day when the month was paid.

    Unknown vendors have no name and unpaid months no date; every month of the history has its row.
    """
    history = counted_settlement_history(orders, rates)
    names = sized_for_broadcast(latest_vendor_names(vendors).select(F.col("key").alias("vendor"), F.col("nombre").alias("vendor_name")))
    dated = history.join(names, "vendor", "left").join(sized_for_broadcast(payout_dates(payouts)), ["period", "vendor"], "left")
    return dated.select(*[f.name for f in STATEMENT.fields])


def write_statements(statements: DataFrame, path: str, titles: dict[str, str] | None = None, fmt: str = "csv") -> None:
    """Writes one file for each raw vendor id, so ``7`` and ``07`` get their own, and replaces the last run's as a whole.

    ``titles`` gives printed headings for columns; others keep their names. A vendor has one row per
    month, so a file stays small however many orders lie behind it.
    """
    spark, titles = statements.sparkSession, titles or {}
    run = start_run(path)
    headed = report_headings(statements, {c: titles.get(c, c) for c in statements.columns})
    by_vendor = headed.withColumn(FOLDER, F.col(f"`{titles.get('vendor', 'vendor')}`")).repartition(FOLDER)
    write_dataset(by_vendor.sortWithinPartitions(FOLDER, f"`{titles.get('period', 'period')}`"), run, fmt, [FOLDER], options=CSV if fmt == "csv" else None)
    finish_run(spark, path, run)


def read_statements(spark: SparkSession, path: str, titles: dict[str, str] | None = None, fmt: str = "csv") -> DataFrame:
    """All statement files of the last finished run, under the columns' own names."""
    titles, run = titles or {}, current_run(spark, path)
    if run is None:
        return spark.createDataFrame([], STATEMENT)
    schema = T.StructType([T.StructField(titles.get(f.name, f.name), f.dataType) for f in STATEMENT.fields] + [T.StructField(FOLDER, T.StringType())])
    back = read_dataset(spark, run, schema, fmt, options=CSV if fmt == "csv" else None).toDF(*[f.name for f in STATEMENT.fields], FOLDER)
    # The id '' has the folder that Spark uses for a missing one; there is no statement without a vendor.
    return back.withColumn("vendor", F.coalesce(FOLDER, F.lit(""))).drop(FOLDER)


VENDOR_PAYOUT_STATEMENT_SQL = f"""
WITH names AS (
  SELECT id AS vendor, arg_max(nombre, (ts, fecha_registro, nombre)) AS vendor_name
  FROM (SELECT *, {order_timestamp_sql('fecha_registro')} AS ts FROM cafeterias) GROUP BY 1
),
counts AS (
  SELECT strftime(created_date, '%Y-%m') AS period, cafeteria AS vendor, count(*) AS orders
  FROM ({COMPLETED_ORDERS_TYPED_SQL}) GROUP BY 1, 2
)
SELECT h.period, h.vendor, vendor_name, orders, payout_date, h.* EXCLUDE (period, vendor)
FROM ({VENDOR_SETTLEMENT_HISTORY_SQL}) h JOIN counts USING (period, vendor)
LEFT JOIN names USING (vendor) LEFT JOIN ({PAYOUT_DATES_SQL}) USING (period, vendor)
"""

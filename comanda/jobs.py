"""Runnable jobs: each reads the snapshot tables from ``source_dir`` and returns its report.

Every job takes ``(spark, source_dir)`` plus keyword parameters with defaults,
reads only the tables it needs, and returns a lazy DataFrame (jobs that must
write, such as exports and stores, write first and return what they wrote, read
back). Jobs that write and are given no ``output_dir`` write to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators import orders as order_ops
from comanda.plans import batch as B
from comanda.plans import cancellations as CN
from comanda.plans import catalog as C
from comanda.plans import cubes as CB
from comanda.plans import customers as CU
from comanda.plans import kitchens as KI
from comanda.plans import prices as P
from comanda.plans import quality as Q
from comanda.plans import receipts as RC
from comanda.plans import vendors as V
from comanda.plans import exports as X
from comanda.plans import models as M
from comanda.plans import orders as O
from comanda.plans import report_definitions as RD
from comanda.plans import reports as R
from comanda.plans import search as SE
from comanda.plans import settlement as S
from comanda.plans import sketches as K
from comanda.plans import statements as SM
from comanda.streaming import orders as ST
from comanda.sources import documents as D
from comanda.sources.sinks import fresh_dir, read_or_empty, write_dataset
from comanda.sources.schemas import TABLE_SCHEMAS
from comanda.sources.tables import read_table, spread

# The report date used when a job is run without one: mid-November 2024.
DEFAULT_AS_OF = date(2024, 11, 15)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_table(spark, source_dir, "ordenes"))


def _as_schema(df: DataFrame, first: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType((first or []) + [f for f in df.schema.fields if f.name not in {x.name for x in first or []}])


# --- settlement -------------------------------------------------------------------------------

def vendor_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time per-vendor settlement sums over completed orders."""
    return S.vendor_totals(_orders(spark, source_dir))


def settlement_grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of all-vendor settlement sums."""
    return S.settlement_grand_total(_orders(spark, source_dir))


def monthly_vendor_settlement(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF,
                              output_dir: str | None = None) -> DataFrame:
    """The month's settlement, written to a store partitioned by ``period`` and read back.

    Only the month's partition is replaced; an empty month leaves it without rows.
    """
    settlement = S.monthly_vendor_settlement(_orders(spark, source_dir), as_of)
    label = f"{as_of:%Y-%m}"
    out = output_dir or fresh_dir(spark, "settlement")
    S.write_months(settlement.withColumn("period", F.lit(label)), [label], out)
    schema = _as_schema(settlement, [T.StructField("period", T.StringType())])
    stored = read_or_empty(spark, out, schema).where(F.col("period") == label).drop("period")
    total_last = F.when(F.col("vendor") == S.TOTAL_LABEL, 1).otherwise(0)
    return stored.orderBy(total_last, F.desc("gross_less_fee"), "vendor")


def settlement_with_vendor_names(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF,
                                 output_dir: str | None = None) -> DataFrame:
    """The month's settlement with vendor names, written as its own table and read back."""
    settlement = S.monthly_vendor_settlement(_orders(spark, source_dir), as_of)
    named = S.settlement_with_vendor_names(settlement, read_table(spark, source_dir, "cafeterias"))
    out = output_dir or fresh_dir(spark, "settlement-names")
    write_dataset(named, out)
    stored = read_or_empty(spark, out, named.schema)
    total_last = F.when(F.col("vendor") == S.TOTAL_LABEL, 1).otherwise(0)
    return stored.orderBy(total_last, F.desc("gross_less_fee"), "vendor")


def vendor_settlement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's settlement, one row per month and vendor."""
    return S.vendor_settlement_history(_orders(spark, source_dir))


def vendor_payout_statement(spark: SparkSession, source_dir: str, titles: dict[str, str] | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Writes one statement file per vendor, with ``titles`` as its headings, and returns them all read back."""
    out = output_dir or fresh_dir(spark, "statements")
    tables = [read_table(spark, source_dir, name) for name in ("cafeterias", "pagos")]
    SM.write_statements(SM.vendor_statements(_orders(spark, source_dir), *tables), out, titles)
    return SM.read_statements(spark, out, titles)


def settlement_outstanding(spark: SparkSession, source_dir: str) -> DataFrame:
    """What payouts have covered and what vendors are still owed, per month and vendor."""
    tables = [read_table(spark, source_dir, name) for name in ("eventos_orden", "pagos")]
    return RC.settlement_outstanding(_orders(spark, source_dir), *tables)


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that reached the platform late, per vendor and month."""
    return RC.late_order_report(_orders(spark, source_dir), read_table(spark, source_dir, "eventos_orden"))


# --- order tables -----------------------------------------------------------------------------

def order_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its exact fee split."""
    return O.order_fees(_orders(spark, source_dir))


def order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with typed and display times."""
    return order_ops.order_timestamps(_orders(spark, source_dir))


def completed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows of completed orders."""
    return O.completed_orders(_orders(spark, source_dir))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items of completed orders."""
    return O.order_lines(_orders(spark, source_dir))


def orders_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per order id, written as a table and read back."""
    deduped = O.orders_dedup(_orders(spark, source_dir))
    out = output_dir or fresh_dir(spark, "orders-dedup")
    write_dataset(deduped, out)
    return read_or_empty(spark, out, deduped.schema)


def normalize_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in the 33-column report form, newest first."""
    return O.normalize_orders(_orders(spark, source_dir))


# --- reports ----------------------------------------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.order_lines(_orders(spark, source_dir))


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders per day."""
    return R.daily_orders(_orders(spark, source_dir))


def status_counts(spark: SparkSession, source_dir: str, only_completed: bool = True) -> DataFrame:
    """Frequency of each status spelling."""
    return R.status_counts(_orders(spark, source_dir), only_completed)


def daily_product_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per day and product."""
    return R.daily_product_quantity(_lines(spark, source_dir))


def last_month_product_quantity(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Units per product in the month before ``as_of``'s."""
    return R.last_month_product_quantity(_lines(spark, source_dir), as_of)


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and gross per customer name."""
    return R.customer_totals(_orders(spark, source_dir))


def product_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and sales per product."""
    return R.product_popularity(_lines(spark, source_dir))


def status_by_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders per status spelling and payment receipt."""
    return R.status_by_receipt(_orders(spark, source_dir))


def institution_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and orders per institution."""
    return R.institution_revenue(_orders(spark, source_dir))


def takeaway_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takeaway versus eat-in orders with shares."""
    return R.takeaway_split(_orders(spark, source_dir))


def peak_hours(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Completed orders per hour of creation in ``as_of``'s month."""
    return R.peak_hours(_orders(spark, source_dir), as_of)


def period_audit(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts and dates around the monthly filter."""
    return R.period_audit(_orders(spark, source_dir), as_of)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The customers with most completed orders."""
    return R.top_k(R.customer_totals(_orders(spark, source_dir)), "orders", "nombre_cliente", k)


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The products with most units sold."""
    return R.top_k(R.product_popularity(_lines(spark, source_dir)), "units", "producto", k)


def top_institutions(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The institutions with most revenue."""
    return R.top_k(R.institution_revenue(_orders(spark, source_dir)), "gross", "institucion", k)


def newest_first_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row, newest first, with its position."""
    return R.newest_first_ranking(_orders(spark, source_dir))


def report_from_definition(spark: SparkSession, source_dir: str, definition: RD.ReportDefinition = RD.WITHHELD_TAXES,
                           output_dir: str | None = None) -> DataFrame:
    """Writes the report that ``definition`` describes and returns it read back, in its order.

    Its source is a snapshot table or a job of this module, by name.
    """
    job = globals().get(definition.source)
    if definition.source in TABLE_SCHEMAS:
        source = read_table(spark, source_dir, definition.source)
    elif getattr(job, "__module__", None) == __name__:
        source = job(spark, source_dir)
    else:
        raise ValueError(f"no table or job is named {definition.source!r}")
    out = output_dir or fresh_dir(spark, "report")
    return RD.write_report(RD.defined_report(source, definition), definition, out)


# --- catalog ----------------------------------------------------------------------------------

def products_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product catalog with numeric price and stock."""
    return C.products_typed(read_table(spark, source_dir, "productos"))


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog summary: products, in stock, mean/max/min price."""
    return C.product_stats(C.products_typed(read_table(spark, source_dir, "productos")))


def ingredient_options_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients with their options spread into numbered columns."""
    return C.ingredient_options_wide(read_table(spark, source_dir, "ingredientes"))


def option_fill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many ingredients fill each numbered option column."""
    return C.option_fill_counts(read_table(spark, source_dir, "ingredientes"))


def city_activity_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inactive and active institutions per city."""
    return C.city_activity_pivot(read_table(spark, source_dir, "instituciones"))


def city_active_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Institutions per city with the share active."""
    return C.city_active_share(read_table(spark, source_dir, "instituciones"))


# --- exports ----------------------------------------------------------------------------------

# Default export window: the whole of 2024.
EXPORT_START = date(2024, 1, 1)
EXPORT_END = date(2024, 12, 31)
# Default cutoff for rewriting a by-vendor export.
REWRITE_SINCE = date(2024, 7, 1)


def completed_orders_monthly_export(spark: SparkSession, source_dir: str, since: date = EXPORT_START,
                                    output_dir: str | None = None) -> DataFrame:
    """Completed orders since ``since``, exported one folder per month, read back."""
    return X.write_by_month(_orders(spark, source_dir), since, output_dir or fresh_dir(spark, "by-month"))


def completed_orders_range_export(spark: SparkSession, source_dir: str, start: date | None = EXPORT_START,
                                  end: date = EXPORT_END, output_dir: str | None = None) -> DataFrame:
    """Completed orders between two dates, exported as one table, read back."""
    return X.write_date_range(_orders(spark, source_dir), start, end, output_dir or fresh_dir(spark, "range"))


def completed_orders_vendor_export(spark: SparkSession, source_dir: str, start: date = EXPORT_START,
                                   end: date = EXPORT_END, output_dir: str | None = None) -> DataFrame:
    """Completed orders between two dates, exported one folder per raw vendor id, read back."""
    return X.write_by_vendor(_orders(spark, source_dir), start, end, output_dir or fresh_dir(spark, "by-vendor"))


def vendor_export_rewrite_relabel(spark: SparkSession, source_dir: str, since: date = REWRITE_SINCE,
                                  export_dir: str | None = None, output_dir: str | None = None,
                                  start: date = EXPORT_START, end: date = EXPORT_END) -> DataFrame:
    """Rewrites a by-vendor export from ``since`` on, one folder per vendor name, read back.

    Without ``export_dir`` the by-vendor export is first produced from the snapshot.
    """
    if export_dir is None:
        export_dir = fresh_dir(spark, "by-vendor")
        X.write_by_vendor(_orders(spark, source_dir), start, end, export_dir)
    export = X.read_vendor_export(spark, export_dir)
    target = output_dir or fresh_dir(spark, "by-vendor-name")
    return X.rewrite_relabel(export, read_table(spark, source_dir, "cafeterias"), since, export_dir, target)


def column_width_profile(spark: SparkSession, source_dir: str, start: date = EXPORT_START,
                         end: date = EXPORT_END) -> DataFrame:
    """Display widths per vendor group and order column of the by-vendor export."""
    return X.column_width_profile(X.vendor_export_rows(_orders(spark, source_dir), start, end))


# --- customers --------------------------------------------------------------------------------

def customer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer document and month: orders, gross, distinct vendors."""
    return CU.customer_monthly_activity(_orders(spark, source_dir))


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each completed order with its customer's running count and spend."""
    return CU.customer_running_spend(_orders(spark, source_dir))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: customers, repeat customers and their share."""
    return CU.repeat_customer_rate(_orders(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first orders and their later activity."""
    return CU.customer_cohorts(_orders(spark, source_dir))


def orphan_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: orders and those whose customer is not a registered app user."""
    return CU.orphan_customer_orders(_orders(spark, source_dir), read_table(spark, source_dir, "usuarios_app"))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer documents linked into persons through shared phone numbers."""
    return CU.customer_identity_resolution(_orders(spark, source_dir), read_table(spark, source_dir, "usuarios_app"))


# --- vendors ----------------------------------------------------------------------------------

def vendor_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and day: orders, gross, vendor net."""
    return V.vendor_daily_revenue(_orders(spark, source_dir))


def product_sales_by_vendor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, sales and orders per vendor, month and product."""
    return V.product_sales_by_vendor_month(_orders(spark, source_dir))


def cancellation_rate_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and month: placed, completed and cancelled orders."""
    return V.cancellation_rate_by_vendor(_orders(spark, source_dir))


def fulfilment_time_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: minutes from creation to completion."""
    return V.fulfilment_time_by_vendor(_orders(spark, source_dir))


def fulfilment_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: the minutes within which 90 and 99 of 100 orders were finished."""
    return V.fulfilment_time_percentiles(_orders(spark, source_dir))


def vendor_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and month: gross against the previous month."""
    return V.vendor_month_over_month(S.vendor_settlement_history(_orders(spark, source_dir)))


def vendor_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors ranked by net payout within each month."""
    return V.vendor_monthly_rank(S.vendor_settlement_history(_orders(spark, source_dir)))


def city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross of completed orders per city of the ordering institution."""
    return V.city_revenue(_orders(spark, source_dir), read_table(spark, source_dir, "instituciones"))


def unknown_vendor_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders naming a vendor id the vendor table lacks, per raw id."""
    return V.unknown_vendor_orders(_orders(spark, source_dir), read_table(spark, source_dir, "cafeterias"))


def item_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders whose gross differs from item totals plus fee."""
    return V.item_total_mismatch(_orders(spark, source_dir))


def ordered_products_out_of_stock(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Products sold in ``as_of``'s month although listed without stock."""
    return V.ordered_products_out_of_stock(_orders(spark, source_dir), read_table(spark, source_dir, "productos"), as_of)


def item_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items charged below or above the vendor's catalog price, with the difference."""
    return P.item_price_audit(_orders(spark, source_dir), read_table(spark, source_dir, "productos"))


def unmatched_item_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item names that match no catalog product."""
    return V.unmatched_item_names(_orders(spark, source_dir), read_table(spark, source_dir, "productos"))


def product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Products bought together, with co-occurrence counts and support."""
    return V.product_pairs(_orders(spark, source_dir), min_orders)


# --- quality ----------------------------------------------------------------------------------

def order_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw order column: nulls, blanks and unreadable cells."""
    return Q.order_quality_profile(_orders(spark, source_dir))


def snapshot_ingest_validate(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validated ingestion of the seven tables, bad orders quarantined."""
    return Q.snapshot_ingest_validate(spark, source_dir, quarantine_dir or fresh_dir(spark, "quarantine"))


def document_export_restore(spark: SparkSession, source_dir: str, export_dir: str | None = None,
                            target_dir: str | None = None) -> DataFrame:
    """Restores the typed tables from an export of items with differing keys; returns how often each field occurs.

    Without ``export_dir`` the snapshot is exported first.
    """
    if export_dir is None:
        export_dir = fresh_dir(spark, "document-export")
        D.export_tables(spark, source_dir, export_dir)
    return D.restore_tables(spark, export_dir, target_dir or fresh_dir(spark, "restored-tables"))


def scan_limit_count(spark: SparkSession, source_dir: str, table: str = "ordenes", n: int | None = 1000) -> DataFrame:
    """How many rows a preview scan of at most ``n`` rows returns (0 or None: all)."""
    return read_table(spark, source_dir, table, limit=n).agg(F.count(F.lit(1)).alias("rows"))


# The preview scan's row count restated in DuckDB, for the default bound of 1000 order rows.
SCAN_LIMIT_COUNT_SQL = "SELECT CAST(least(count(*), 1000) AS BIGINT) AS rows FROM ordenes"


# --- stores and the nightly run ---------------------------------------------------------------

# Default months rerun into the settlement store: autumn 2024, one month twice, one empty month.
RERUN_AS_OF = [date(2024, 9, 15), date(2024, 10, 15), date(2024, 11, 15), date(2024, 10, 1), date(2030, 1, 15)]


def settlement_history_rerun(spark: SparkSession, source_dir: str, as_of_dates: list[date] | None = None,
                             store_dir: str | None = None) -> DataFrame:
    """Writes each listed month into a settlement store partitioned by month; returns the whole store."""
    store = store_dir or fresh_dir(spark, "settlement-store")
    S.rerun_months(_orders(spark, source_dir), as_of_dates or RERUN_AS_OF, store)
    schema = T.StructType(
        [T.StructField("vendor", T.StringType())]
        + [T.StructField(c, T.DecimalType(28, 3)) for c in S.SETTLEMENT_MEASURES]
        + [T.StructField("period", T.StringType())]
    )
    stored = read_or_empty(spark, store, schema)
    return stored.select("period", "vendor", *S.SETTLEMENT_MEASURES)


def batch_report_run(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """The nightly run of every report bundle; returns the manifest of datasets written."""
    return B.batch_report_run(spark, source_dir, output_dir or fresh_dir(spark, "bundles"), as_of)


# --- approximate reports ----------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per vendor and month."""
    return K.approx_distinct_customers(_orders(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of order gross per vendor."""
    return K.approx_amount_quantiles(_orders(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Approximate best-selling products from bounded-memory summaries."""
    return K.approx_top_products(_orders(spark, source_dir), k)


# --- streaming --------------------------------------------------------------------------------

def _stream_source(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/ordenes.parquet"


def streaming_vendor_settlement(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly vendor settlement kept current over the order stream; the table after all input."""
    return ST.streaming_vendor_settlement(spark, _stream_source(source_dir), work_dir or fresh_dir(spark, "stream-settlement"))


def streaming_hourly_orders(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Completed orders per vendor and hour over the order stream."""
    return ST.streaming_hourly_orders(spark, _stream_source(source_dir), work_dir or fresh_dir(spark, "stream-hourly"))


def streaming_completed_orders_sink(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Completed orders appended once each to a clean table over the order stream."""
    return ST.streaming_completed_orders_sink(spark, _stream_source(source_dir), work_dir or fresh_dir(spark, "stream-clean"))


# --- models and matching ----------------------------------------------------------------------

# Orders created before this day train the cancellation model; later ones are held out.
TRAIN_BEFORE = date(2024, 9, 1)


def order_cancellation_model(spark: SparkSession, source_dir: str, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Cancellation risk of every order, from a model trained on earlier months.

    ``held_out_auc`` repeats the model's area under the ROC curve on the months
    from ``train_before`` on.
    """
    scores, auc = M.order_cancellation_model(_orders(spark, source_dir), train_before)
    return scores.withColumn("held_out_auc", F.lit(auc).cast("double"))


def vendor_demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Each vendor's forecast daily completed orders for the coming ``horizon`` days."""
    return M.vendor_demand_forecast(_orders(spark, source_dir), horizon)


def forecast_backtest(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """The forecast's error per vendor on the last ``horizon`` days, held out, against a flat mean."""
    return M.forecast_backtest(_orders(spark, source_dir), horizon)


def vendor_name_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor codes and name variants resolved to canonical vendors."""
    return M.vendor_name_matching(_orders(spark, source_dir), read_table(spark, source_dir, "cafeterias"))


# --- operations -------------------------------------------------------------------------------

def kitchen_load_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most orders each vendor's kitchen had open at once, day by day."""
    return KI.kitchen_load_by_day(_orders(spark, source_dir))


def cancellation_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """What cancelled orders cost each vendor per month and reason."""
    return CN.cancellation_losses(_orders(spark, source_dir), read_table(spark, source_dir, "eventos_orden"))


def sales_cube(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sales totals for every mix of month, city, vendor and takeaway, written as a table and read back."""
    cube = CB.sales_cube(_orders(spark, source_dir), read_table(spark, source_dir, "instituciones"))
    path = output_dir or fresh_dir(spark, "sales-cube")
    write_dataset(cube, path)
    return spark.read.schema(cube.schema).parquet(path)


# --- search -----------------------------------------------------------------------------------

def table_search_page(spark: SparkSession, source_dir: str, table: str = "ordenes", term: str | None = "piña",
                      sort: list[tuple[str, str]] | None = None, page: int = 0, size: int = 10) -> DataFrame:
    """One sorted page of the rows of ``table`` whose text matches ``term``."""
    df = read_table(spark, source_dir, table)
    df = spread(df) if table in ("ordenes", "usuarios_app") else df
    column = next((c for c in ("fecha_creacion", "fecha_registro") if c in df.columns), df.columns[0])
    return SE.table_search_page(df, term, sort if sort is not None else [(column, "desc")], page, size)

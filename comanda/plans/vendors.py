"""Vendor analytics: daily revenue, product mix, cancellations, fulfilment, trends and rankings.

Per-vendor aggregates combine map-side before the shuffle, so the vendor that
takes a tenth (or a third) of all orders costs one row per task. Windows run only
over already-aggregated rows (one per vendor and month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import (
    COMPLETED_ORDERS_TYPED_SQL, COMPLETED_SQL, money_sql, order_timestamp_sql,
)
from comanda.functions.items import item_texts
from comanda.functions.parsing import SUM_TYPE, is_cancelled, is_completed, money, name_key, period
from comanda.operators.lookups import hot_keys, join_hot_split, sized_for_broadcast
from comanda.operators.ranks import exact_median, exact_quantiles
from comanda.operators.orders import (
    completed_distinct, distinct_orders, in_month, with_amounts, with_fees, with_times, with_vendor,
)
from comanda.plans.catalog import products_typed
from comanda.plans.orders import ORDER_ITEMS_SQL, order_lines
from comanda.plans.settlement import VENDOR_SETTLEMENT_HISTORY_SQL
from comanda.sources.sinks import materialize


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def vendor_daily_revenue(orders: DataFrame) -> DataFrame:
    """Per vendor and day: completed orders, gross and the vendors' net payout."""
    rows = with_fees(with_vendor(with_times(completed_distinct(
        orders, "cafeteria", "fecha_creacion", "monto", "tasa")))).where(F.col("created_date").isNotNull())
    return rows.groupBy("vendor", "created_date").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("monto_value").alias("gross"), _sum0("vendor_net").alias("vendor_net")
    )


def product_sales_by_vendor_month(orders: DataFrame) -> DataFrame:
    """Units, line sales and orders per vendor, month and product."""
    lines = order_lines(orders, carry=["cafeteria"]).where(
        F.col("cafeteria").isNotNull() & F.col("created_date").isNotNull()
    )
    return (
        lines.groupBy(F.col("cafeteria").alias("vendor"), period("created_date").alias("period"), "producto")
        .agg(
            F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units"),
            _sum0("precio_total").alias("sales"),
            F.countDistinct("id_orden").alias("orders"),
        )
    )


def cancellation_rate_by_vendor(orders: DataFrame) -> DataFrame:
    """Per vendor and month, over all orders: placed, completed, cancelled and the cancelled share."""
    rows = with_vendor(with_times(distinct_orders(orders, "cafeteria", "fecha_creacion", "orden_completada"))).where(F.col("created_date").isNotNull())
    out = rows.groupBy("vendor", period("created_date").alias("period")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count_if(is_completed("orden_completada")).alias("completed"),
        F.count_if(is_cancelled("orden_completada")).alias("cancelled"),
    )
    return out.withColumn("cancel_rate", (F.col("cancelled") / F.col("placed")).cast("double"))


def fulfilment_minutes(orders: DataFrame) -> DataFrame:
    """Completed orders (exact repeats once) by ``vendor`` with ``minutes`` from creation to completion.

    Null for orders that lack either time or finish before they start.
    """
    rows = with_vendor(with_times(completed_distinct(orders, "cafeteria", "fecha_creacion", "fecha_terminacion")))
    minutes = F.expr("timestampdiff(MICROSECOND, created_at, completed_at)") / F.lit(60_000_000.0)
    return rows.withColumn("minutes", F.when(minutes >= 0, minutes).cast("double"))


def fulfilment_time_by_vendor(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per vendor: minutes from creation to completion, mean, exact median and maximum.

    Orders missing either time or finishing before they start are counted in
    ``skipped``. Counts, mean and maximum combine map-side; the median is ranked
    over range partitions (:func:`exact_median`), so a vendor holding a third of
    all orders never has its durations gathered in one task.
    """
    rows = fulfilment_minutes(orders)
    stats = rows.groupBy("vendor").agg(
        F.count("minutes").alias("orders"),
        F.count_if(F.col("minutes").isNull()).alias("skipped"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = exact_median(rows, "vendor", "minutes", "median_minutes", partitions)
    return stats.join(medians, "vendor", "left").select(
        "vendor", "orders", "skipped", "mean_minutes", "median_minutes", "max_minutes"
    )


def fulfilment_time_percentiles(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per vendor: the minutes within which 90 and 99 of 100 completed orders were finished, exactly.

    ``measured`` orders have both times; the others are ``skipped``. Percentiles lie
    between two orders where no single one marks them (:func:`exact_quantiles`), and
    are null for a vendor without measured orders.
    """
    rows = fulfilment_minutes(orders)
    counts = rows.groupBy("vendor").agg(
        F.count("minutes").alias("measured"), F.count_if(F.col("minutes").isNull()).alias("skipped"))
    tails = exact_quantiles(rows, "vendor", "minutes", {"p90_minutes": 0.9, "p99_minutes": 0.99}, partitions)
    return counts.join(tails, "vendor", "left").select("vendor", "measured", "skipped", "p90_minutes", "p99_minutes")


def vendor_month_over_month(history: DataFrame) -> DataFrame:
    """Per vendor and month: gross, the previous calendar month's gross, the change and its percent.

    A month with no row before it has no previous gross, even if older months do.
    """
    w = Window.partitionBy("vendor").orderBy("period")
    prev_period = F.date_format(F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), -1), "yyyy-MM")
    rows = history.select("vendor", "period", "gross").withColumns({
        "_lag_period": F.lag("period").over(w), "_lag_gross": F.lag("gross").over(w), "_want": prev_period,
    })
    previous = F.when(F.col("_lag_period") == F.col("_want"), F.col("_lag_gross"))
    out = rows.withColumn("previous_gross", previous.cast(SUM_TYPE))
    change = (F.col("gross") - F.col("previous_gross")).cast(SUM_TYPE)
    pct = F.when(F.col("previous_gross") != 0, change.cast("double") * 100.0 / F.col("previous_gross").cast("double"))
    return out.select("vendor", "period", "gross", "previous_gross", change.alias("change"), pct.alias("change_pct"))


def vendor_monthly_rank(history: DataFrame) -> DataFrame:
    """Vendors ranked within each month by vendor net (dense rank), with their share of the month."""
    w = Window.partitionBy("period").orderBy(F.desc("vendor_net"))
    total = F.sum("vendor_net").over(Window.partitionBy("period"))
    share = F.when(total != 0, F.col("vendor_net").cast("double") / total.cast("double"))
    return history.select(
        "period", "vendor", "vendor_net", F.dense_rank().over(w).cast("int").alias("rank"), share.alias("share")
    )


def with_city(orders: DataFrame, institutions: DataFrame) -> DataFrame:
    """``orders`` with ``ciudad``, the city of the order's institution.

    Names match trimmed and lower-cased; when several institutions share a name
    the least id wins. Orders matching none (or a city-less one) get a null city.
    The institution list is broadcast after its size is checked.
    """
    inst = (
        institutions.where(F.col("nombre").isNotNull() & F.col("id").isNotNull())
        .groupBy(F.lower(F.trim("nombre")).alias("_name"))
        .agg(F.min_by(F.trim("ciudad"), F.col("id")).alias("ciudad"))
    )
    return orders.withColumn("_name", F.lower(F.trim("institucion"))).join(sized_for_broadcast(inst), "_name", "left").drop("_name")


def city_revenue(orders: DataFrame, institutions: DataFrame) -> DataFrame:
    """Gross of completed orders per city; orders without a known city go to a null one."""
    rows = with_city(with_amounts(completed_distinct(orders, "institucion", "monto", "tasa")), institutions)
    return rows.groupBy("ciudad").agg(F.count(F.lit(1)).alias("orders"), _sum0("monto_value").alias("gross"))


def unknown_vendor_orders(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Orders whose raw vendor id matches no vendor id exactly, per raw id, with how many completed."""
    known = sized_for_broadcast(vendors.select(F.col("id").alias("cafeteria")).where(F.col("cafeteria").isNotNull()).distinct())
    rows = distinct_orders(orders, "cafeteria", "orden_completada").where(F.col("cafeteria").isNotNull())
    unknown = rows.join(known, "cafeteria", "left_anti")
    return unknown.groupBy("cafeteria").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_completed("orden_completada")).alias("completed")
    )


def item_total_mismatch(orders: DataFrame) -> DataFrame:
    """Completed orders whose gross differs from their item totals plus service fee.

    Item totals are summed inside each order's own item list (a higher-order
    ``aggregate``), so no line table is built or joined back; each element's total
    is read with ``get_json_object``, which needs no full record parse.
    """
    rows = with_amounts(completed_distinct(orders, "monto", "tasa", "productos_json"))
    texts = F.filter(item_texts("productos_json"), lambda e: e.isNotNull())
    zero = F.lit(0).cast("decimal(18,3)")
    totals = F.transform(
        texts, lambda e: F.coalesce(money(F.get_json_object(e, "$.precioTotal")), zero).cast(SUM_TYPE)
    )
    items_total = F.aggregate(totals, F.lit(0).cast(SUM_TYPE), lambda acc, x: (acc + x).cast(SUM_TYPE))
    rows = rows.withColumn("items_total", F.coalesce(items_total, F.lit(0).cast(SUM_TYPE)))
    expected = (F.col("items_total") + F.col("tasa_value")).cast(SUM_TYPE)
    diff = (F.col("monto_value") - expected).cast(SUM_TYPE)
    cond = F.col("monto_value").isNotNull() & F.col("tasa_value").isNotNull() & (diff != 0)
    return rows.where(cond).select(
        "id_orden", F.col("monto_value").alias("monto"), F.col("tasa_value").alias("tasa"), "items_total",
        diff.alias("difference"),
    )


def ordered_products_out_of_stock(orders: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Catalog products sold in completed orders of ``as_of``'s month although listed without stock.

    A line matches a product by normalised name and the order's vendor id.
    """
    lines = order_lines(orders, carry=["cafeteria"]).where(in_month("created_date", as_of))
    lines = lines.select(name_key("producto").alias("_name"), "cafeteria", "cantidad")
    out_of_stock = products_typed(products).where(F.col("cantidad_disponible") <= 0).select(
        "id", "nombre", name_key("nombre").alias("_name"), "cafeteria"
    )
    joined = lines.join(sized_for_broadcast(out_of_stock), ["_name", "cafeteria"])
    return joined.groupBy("id", "nombre").agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units"))


def unmatched_item_names(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Item names (normalised) that match no catalog product name, with lines and units."""
    lines = order_lines(orders).select(name_key("producto").alias("name_key"), "cantidad").where(
        F.col("name_key") != ""
    )
    names = products.select(name_key("nombre").alias("name_key")).where(F.col("name_key").isNotNull()).distinct()
    unmatched = lines.join(sized_for_broadcast(names), "name_key", "left_anti")
    return unmatched.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units")
    )


def product_pairs(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought together in completed orders, with orders holding both and support.

    The (order, product) lines are stored once in shared storage, so counting the
    orders with lines and pairing read them without parsing the item lists twice.
    Products below ``min_orders`` are dropped first (a pair is never more frequent
    than either of its products). Each order's remaining products form a sorted,
    de-duplicated array, bounded by the order's own size, whose pairs are generated
    in place; pair counts then combine map-side before the shuffle.
    """
    lines = materialize(order_lines(orders).select("id_orden", "producto").distinct(), "order-products")
    with_lines = lines.select("id_orden").distinct().count()
    basket = lines.where(F.col("producto") != "")
    frequent = basket.groupBy("producto").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    popular = materialize(hot_keys(basket, "producto"), "popular-products")
    kept = join_hot_split(basket, frequent.select("producto"), "producto", popular)
    sets = kept.groupBy("id_orden").agg(F.array_sort(F.collect_list("producto")).alias("items"))
    sets = sets.where(F.size("items") >= 2)
    n = F.size("items")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.slice("items", i + 2, n), lambda b: F.struct(F.get("items", i).alias("a"), b.alias("b"))),
    ))
    counted = sets.select(F.explode(pairs).alias("p")).groupBy(
        F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("orders"))
    support = F.col("orders") / F.lit(float(with_lines)) if with_lines else F.lit(None).cast("double")
    return counted.where(F.col("orders") >= min_orders).withColumn("support", support.cast("double"))


# DuckDB restatements. ``:as_of`` is a DATE literal.
_VENDOR_ORDERS_SQL = f"SELECT * FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE cafeteria IS NOT NULL"

VENDOR_DAILY_REVENUE_SQL = f"""
SELECT cafeteria AS vendor, created_date, count(*) AS orders,
       CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross,
       CAST(COALESCE(SUM(vendor_net), 0) AS DECIMAL(28,3)) AS vendor_net
FROM ({_VENDOR_ORDERS_SQL}) WHERE created_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SALES_BY_VENDOR_MONTH_SQL = f"""
SELECT cafeteria AS vendor, strftime(created_date, '%Y-%m') AS period, producto,
       CAST(COALESCE(SUM(cantidad_raw), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(precio_total), 0) AS DECIMAL(28,3)) AS sales, count(DISTINCT id_orden) AS orders
FROM ({ORDER_ITEMS_SQL}) WHERE cafeteria IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2, 3
"""

CANCELLATION_RATE_BY_VENDOR_SQL = f"""
SELECT cafeteria AS vendor, strftime(d, '%Y-%m') AS period, count(*) AS placed,
       count(*) FILTER (WHERE {COMPLETED_SQL}) AS completed,
       count(*) FILTER (WHERE lower(trim(orden_completada)) = 'cancelada') AS cancelled,
       CAST(count(*) FILTER (WHERE lower(trim(orden_completada)) = 'cancelada') AS DOUBLE) / count(*) AS cancel_rate
FROM (SELECT *, CAST({order_timestamp_sql('fecha_creacion')} AS DATE) AS d FROM (SELECT DISTINCT * FROM ordenes))
WHERE cafeteria IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
"""

FULFILMENT_TIME_BY_VENDOR_SQL = f"""
SELECT vendor, count(*) FILTER (WHERE ok) AS orders, count(*) FILTER (WHERE NOT ok) AS skipped,
       avg(mins) FILTER (WHERE ok) AS mean_minutes, median(mins) FILTER (WHERE ok) AS median_minutes,
       max(mins) FILTER (WHERE ok) AS max_minutes
FROM (SELECT cafeteria AS vendor, mins, COALESCE(mins >= 0, false) AS ok
      FROM (SELECT *, CAST(epoch_us({order_timestamp_sql('fecha_terminacion')}) - epoch_us(created_at) AS DOUBLE) / 60000000.0 AS mins
            FROM ({_VENDOR_ORDERS_SQL})))
GROUP BY 1
"""

FULFILMENT_TIME_PERCENTILES_SQL = f"""
WITH m AS (
  SELECT cafeteria AS vendor, epoch_us({order_timestamp_sql('fecha_terminacion')}) - epoch_us(created_at) AS us
  FROM ({COMPLETED_ORDERS_TYPED_SQL}) WHERE cafeteria IS NOT NULL
)
SELECT vendor, count(*) FILTER (WHERE us >= 0) AS measured, count(*) FILTER (WHERE us IS NULL OR us < 0) AS skipped,
       quantile_cont(us / 60000000.0::DOUBLE, 0.9) FILTER (WHERE us >= 0) AS p90_minutes,
       quantile_cont(us / 60000000.0::DOUBLE, 0.99) FILTER (WHERE us >= 0) AS p99_minutes
FROM m GROUP BY 1
"""

CITY_REVENUE_SQL = f"""
WITH i AS (SELECT lower(trim(nombre)) AS k, arg_min(trim(ciudad), id) AS ciudad FROM instituciones
           WHERE nombre IS NOT NULL GROUP BY 1)
SELECT i.ciudad, count(*) AS orders, CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross
FROM ({COMPLETED_ORDERS_TYPED_SQL}) o LEFT JOIN i ON lower(trim(o.institucion)) = i.k
GROUP BY 1
"""

UNKNOWN_VENDOR_ORDERS_SQL = f"""
SELECT cafeteria, count(*) AS orders, count(*) FILTER (WHERE {COMPLETED_SQL}) AS completed
FROM (SELECT DISTINCT * FROM ordenes) o
WHERE cafeteria IS NOT NULL AND cafeteria NOT IN (SELECT id FROM cafeterias WHERE id IS NOT NULL)
GROUP BY 1
"""

ORDERED_PRODUCTS_OUT_OF_STOCK_SQL = f"""
WITH l AS (SELECT lower(trim(regexp_replace(producto, '\\s+', ' ', 'g'))) AS k, cafeteria, cantidad_raw
           FROM ({ORDER_ITEMS_SQL})
           WHERE created_date >= CAST(date_trunc('month', :as_of) AS DATE)
             AND created_date < CAST(date_trunc('month', :as_of) + INTERVAL 1 MONTH AS DATE)),
p AS (SELECT id, nombre, lower(trim(regexp_replace(nombre, '\\s+', ' ', 'g'))) AS k, cafeteria
      FROM productos
      WHERE regexp_full_match(trim(cantidad_disponible), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
        AND TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)) = floor(TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)))
        AND TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)) <= 0)
SELECT p.id, p.nombre, CAST(COALESCE(SUM(cantidad_raw), 0) AS BIGINT) AS units
FROM l JOIN p ON l.k = p.k AND l.cafeteria = p.cafeteria GROUP BY 1, 2
"""

UNMATCHED_ITEM_NAMES_SQL = f"""
SELECT k AS name_key, count(*) AS lines, CAST(COALESCE(SUM(cantidad_raw), 0) AS BIGINT) AS units
FROM (SELECT lower(trim(regexp_replace(producto, '\\s+', ' ', 'g'))) AS k, cantidad_raw FROM ({ORDER_ITEMS_SQL}))
WHERE k <> '' AND k NOT IN (SELECT lower(trim(regexp_replace(nombre, '\\s+', ' ', 'g'))) FROM productos WHERE nombre IS NOT NULL)
GROUP BY 1
"""

PRODUCT_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT id_orden, producto FROM ({ORDER_ITEMS_SQL})),
n AS (SELECT count(DISTINCT id_orden) AS n FROM l),
b AS (SELECT * FROM l WHERE producto <> '')
SELECT x.producto AS product_a, y.producto AS product_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
FROM b x JOIN b y ON x.id_orden = y.id_orden AND x.producto < y.producto, n
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ITEM_TOTAL_MISMATCH_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN ltrim(productos_json) LIKE '{{%' THEN '[' || productos_json || ']' ELSE productos_json END AS js
  FROM ({COMPLETED_ORDERS_TYPED_SQL})
),
a AS (
  SELECT *, CASE WHEN json_valid(js) AND json_type(TRY_CAST(js AS JSON)) = 'ARRAY'
                 THEN json_extract(TRY_CAST(js AS JSON), '$[*]') END AS els FROM o
),
t AS (
  SELECT id_orden, m, t,
         CAST(COALESCE(list_sum(list_transform(list_filter(els, lambda e: json_type(e) <> 'NULL'),
              lambda e: COALESCE({money_sql("json_extract_string(e, '$.precioTotal')")}, 0))), 0) AS DECIMAL(28,3)) AS items_total
  FROM a
)
SELECT id_orden, m AS monto, t AS tasa, items_total, CAST(m - (items_total + t) AS DECIMAL(28,3)) AS difference
FROM t WHERE m IS NOT NULL AND t IS NOT NULL AND m <> items_total + t
"""

VENDOR_MONTH_OVER_MONTH_SQL = f"""
WITH h AS ({VENDOR_SETTLEMENT_HISTORY_SQL}),
l AS (SELECT vendor, period, gross,
             CASE WHEN lag(period) OVER w = strftime(CAST(period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
                  THEN lag(gross) OVER w END AS previous_gross
      FROM h WINDOW w AS (PARTITION BY vendor ORDER BY period))
SELECT vendor, period, gross, CAST(previous_gross AS DECIMAL(28,3)) AS previous_gross,
       CAST(gross - previous_gross AS DECIMAL(28,3)) AS change,
       CASE WHEN previous_gross <> 0 THEN CAST(gross - previous_gross AS DOUBLE) * 100.0 / CAST(previous_gross AS DOUBLE) END
         AS change_pct
FROM l
"""

VENDOR_MONTHLY_RANK_SQL = f"""
SELECT period, vendor, vendor_net,
       CAST(dense_rank() OVER (PARTITION BY period ORDER BY vendor_net DESC) AS INT) AS rank,
       CASE WHEN SUM(vendor_net) OVER (PARTITION BY period) <> 0
            THEN CAST(vendor_net AS DOUBLE) / CAST(SUM(vendor_net) OVER (PARTITION BY period) AS DOUBLE) END AS share
FROM ({VENDOR_SETTLEMENT_HISTORY_SQL})
"""

"""Customer analytics: activity, running spend, repeat rates, cohorts, identity and orphans.

The customer is the document number as typed, trimmed; rows without one are
left out. Twenty frequent customers recur throughout the data, so nothing here
gathers one customer's orders into a single task: running totals are computed
over range partitions of the ordered rows and stitched together through a
table of carried totals no larger than the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL, COMPLETED_SQL, order_timestamp_sql
from comanda.functions.parsing import SUM_TYPE, period, phone_key
from comanda.operators.components import connected_components
from comanda.operators.orders import completed_distinct, distinct_orders, with_amounts, with_times
from comanda.operators.lookups import hot_keys, join_hot_split
from comanda.operators.ranks import range_partitioned
from comanda.sources.sinks import materialize


def _customer() -> F.Column:
    return F.trim(F.col("documento_cliente"))


def _with_customer(df: DataFrame) -> DataFrame:
    return df.withColumn("documento_cliente", _customer()).where(
        F.col("documento_cliente").isNotNull() & (F.col("documento_cliente") != "")
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Completed orders (exact repeats once) with trimmed customer, typed times and amounts."""
    return with_amounts(with_times(_with_customer(completed_distinct(
        orders, "documento_cliente", "cafeteria", "fecha_creacion", "monto", "tasa"))))


def customer_monthly_activity(orders: DataFrame) -> DataFrame:
    """Per customer and month: completed orders, gross and distinct vendors."""
    rows = customer_orders(orders).where(F.col("created_date").isNotNull())
    return (
        rows.withColumn("period", period("created_date"))
        .groupBy("documento_cliente", "period")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("monto_value"), F.lit(0)).cast(SUM_TYPE).alias("gross"),
            F.countDistinct("cafeteria").alias("vendors"),
        )
    )


def customer_running_spend(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each completed order with the customer's running order count and gross up to it.

    Orders run by creation time, then id (then amount, for copies of one id).
    The rows are range-partitioned on that full order, so one customer's orders
    may span many partitions and a customer holding a third of all orders is
    split as evenly as everyone else. Inside a partition a window numbers each
    customer's rows; a customer continuing from earlier partitions adds the
    counts and sums of its rows there. Such continuing (customer, partition)
    pairs exist only where a customer straddles a partition boundary, at most
    one per partition, so that offset table is bounded by the partition count
    and is broadcast. The numbering and the offsets must see the same
    partitions: both read the one range shuffle (Spark reuses an exchange that
    appears twice in a plan), and where exchange reuse is turned off the
    partitioned rows are stored once in shared storage instead.
    """
    rows = customer_orders(orders).where(F.col("created_at").isNotNull()).select(
        "documento_cliente", "id_orden", "created_at",
        F.coalesce(F.col("monto_value"), F.lit(0)).cast(SUM_TYPE).alias("m"),
    )
    key = ["documento_cliente", "created_at", "id_orden", "m"]
    ranged = range_partitioned(rows, key, partitions)
    inside = Window.partitionBy("documento_cliente", "_part").orderBy(
        "created_at", "id_orden", "m"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({"_n": F.count(F.lit(1)).over(inside), "_g": F.sum("m").over(inside)})
    blocks = ranged.groupBy("documento_cliente", "_part").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("m").alias("_bg")
    )
    before = Window.partitionBy("documento_cliente").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = blocks.select(
        "documento_cliente", "_part",
        F.sum("_bn").over(before).alias("_on"),
        F.sum("_bg").over(before).alias("_og"),
    ).where(F.col("_on").isNotNull())
    joined = local.join(F.broadcast(carried), ["documento_cliente", "_part"], "left")
    return joined.select(
        "documento_cliente", "id_orden", "created_at",
        (F.coalesce("_on", F.lit(0)) + F.col("_n")).cast("bigint").alias("order_number"),
        (F.coalesce("_og", F.lit(0)) + F.col("_g")).cast(SUM_TYPE).alias("running_gross"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per month: customers with completed orders, those with two or more, and the share."""
    rows = customer_orders(orders).where(F.col("created_date").isNotNull())
    per = rows.groupBy(period("created_date").alias("period"), "documento_cliente").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per.groupBy("period").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeaters")
    )
    return out.withColumn("repeat_rate", (F.col("repeaters") / F.col("customers")).cast("double"))


def _month_index(p: F.Column) -> F.Column:
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first completed order, and how many are active
    in each later month. One row per (cohort, period) with at least one active customer.
    """
    rows = customer_orders(orders).where(F.col("created_date").isNotNull())
    active = rows.select("documento_cliente", period("created_date").alias("period")).distinct()
    first = active.groupBy("documento_cliente").agg(F.min("period").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(first, "documento_cliente").groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("active")
    )
    return counts.join(sizes, "cohort").select(
        "cohort", "period",
        (_month_index(F.col("period")) - _month_index(F.col("cohort"))).cast("int").alias("months_since"),
        "active", "cohort_size",
    )


def orphan_customer_orders(orders: DataFrame, app_users: DataFrame) -> DataFrame:
    """Per month: all orders (exact repeats once) and those whose document is not a registered app user.

    Orders are counted per month and document before the join, so a busy customer,
    or all orders without a document, enter it as one row a month.
    """
    rows = with_times(distinct_orders(orders, "fecha_creacion", "documento_cliente")).where(F.col("created_date").isNotNull())
    per_doc = rows.groupBy(period("created_date").alias("period"), _customer().alias("doc")).agg(
        F.count(F.lit(1)).alias("n")
    )
    users = app_users.select(F.trim("documento").alias("doc")).where(F.col("doc") != "").distinct()
    matched = per_doc.join(users.withColumn("_known", F.lit(True)), "doc", "left")
    orphaned = F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)
    return matched.groupBy("period").agg(F.sum("n").alias("orders"), F.sum(orphaned).alias("orphans"))


def _documents_and_phones(orders: DataFrame, app_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    docs_o = orders.select(F.trim("documento_cliente").alias("doc"), phone_key("celular_cliente").alias("phone"))
    docs_u = app_users.select(F.trim("documento").alias("doc"), phone_key("celular").alias("phone"))
    both = docs_o.unionByName(docs_u).where(F.col("doc").isNotNull() & (F.col("doc") != ""))
    nodes = both.select("doc").distinct()
    edges = both.where(F.col("phone").isNotNull()).distinct()
    return nodes, edges


def customer_identity_resolution(orders: DataFrame, app_users: DataFrame) -> DataFrame:
    """Links customer documents that share a phone number (last ten digits) into one person.

    Every document is linked with the least document of each of its phones, and
    persons are the connected components of these links; their number of rounds grows
    with the logarithm of the longest chain. Handing a busy phone's least document to
    its documents, and a large person's size to its documents, joins those few hot
    keys by broadcast (:func:`join_hot_split`), so they never gather in one task.
    ``person`` is the least document of the component and ``size`` its number of documents.
    """
    nodes, edges = _documents_and_phones(orders, app_users)
    edges = materialize(edges, "identity-edges")
    busy_phones = materialize(hot_keys(edges, "phone"), "identity-busy-phones")
    least = edges.groupBy("phone").agg(F.min("doc").alias("least"))
    links = join_hot_split(edges, least, "phone", busy_phones).select(F.col("doc").alias("a"), F.col("least").alias("b"))
    alone = nodes.select(F.col("doc").alias("a"), F.col("doc").alias("b"))
    persons = connected_components(materialize(links.union(alone), "identity-links"))
    labels = materialize(persons.select(F.col("node").alias("doc"), F.col("component").alias("label")), "identity-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    big = materialize(hot_keys(labels, "label"), "identity-large-persons")
    return join_hot_split(labels, sizes, "label", big).select(
        F.col("doc").alias("documento"), F.col("label").alias("person"), "size"
    )


# DuckDB restatements.
_CUSTOMER_ORDERS_SQL = f"""
SELECT * REPLACE (trim(documento_cliente) AS documento_cliente)
FROM ({COMPLETED_ORDERS_TYPED_SQL})
WHERE trim(documento_cliente) IS NOT NULL AND trim(documento_cliente) <> ''
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
SELECT documento_cliente, strftime(created_date, '%Y-%m') AS period, count(*) AS orders,
       CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross, count(DISTINCT cafeteria) AS vendors
FROM ({_CUSTOMER_ORDERS_SQL}) WHERE created_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT documento_cliente, id_orden, created_at,
       count(*) OVER w AS order_number,
       CAST(SUM(COALESCE(m, 0)) OVER w AS DECIMAL(28,3)) AS running_gross
FROM ({_CUSTOMER_ORDERS_SQL}) WHERE created_at IS NOT NULL
WINDOW w AS (PARTITION BY documento_cliente ORDER BY created_at, id_orden, COALESCE(m, 0) NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT period, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeaters,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT strftime(created_date, '%Y-%m') AS period, documento_cliente, count(*) AS n
      FROM ({_CUSTOMER_ORDERS_SQL}) WHERE created_date IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

CUSTOMER_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT documento_cliente, strftime(created_date, '%Y-%m') AS period
           FROM ({_CUSTOMER_ORDERS_SQL}) WHERE created_date IS NOT NULL),
f AS (SELECT documento_cliente, min(period) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort, a.period,
       CAST((CAST(left(a.period, 4) AS INT) * 12 + CAST(right(a.period, 2) AS INT))
          - (CAST(left(f.cohort, 4) AS INT) * 12 + CAST(right(f.cohort, 2) AS INT)) AS INT) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM a JOIN f USING (documento_cliente) JOIN s USING (cohort)
GROUP BY 1, 2, 3
"""

ORPHAN_CUSTOMER_ORDERS_SQL = f"""
WITH o AS (SELECT strftime(CAST({order_timestamp_sql('fecha_creacion')} AS DATE), '%Y-%m') AS period,
                  trim(documento_cliente) AS doc
           FROM (SELECT DISTINCT * FROM ordenes)),
u AS (SELECT DISTINCT trim(documento) AS doc FROM usuarios_app WHERE documento IS NOT NULL)
SELECT period, count(*) AS orders,
       count(*) FILTER (WHERE o.doc IS NULL OR o.doc = '' OR u.doc IS NULL) AS orphans
FROM o LEFT JOIN u ON o.doc = u.doc AND o.doc <> ''
WHERE period IS NOT NULL GROUP BY 1
"""

"""Sales totals for every mix of dimensions, made in one pass over orders."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.duckdb_sql import COMPLETED_ORDERS_TYPED_SQL
from comanda.functions.fees import DEFAULT_RATES, FeeRates
from comanda.functions.parsing import SUM_TYPE, period
from comanda.operators.orders import completed_distinct, with_fees, with_times
from comanda.plans.vendors import with_city

DIMENSIONS = ["period", "ciudad", "vendor", "para_llevar"]


def sales_cube(orders: DataFrame, institutions: DataFrame, rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Completed orders, sums and distinct customers for each subset of month, city, vendor and takeaway.

    ``level`` names the subset's dimensions, joined by commas (empty for the grand total); the others
    are null. A missing value is a null of its own, so every level holds all orders. Customers are
    told by their document; orders without one count for no customer.
    """
    read = ["cafeteria", "institucion", "para_llevar", "documento_cliente", "fecha_creacion", "monto", "tasa"]
    rows = with_city(with_fees(with_times(completed_distinct(orders, *read)), rates), institutions)
    customer = F.trim("documento_cliente")
    # Orders shrink to one row per customer and mix of values before they are copied to all 16 levels.
    base = rows.groupBy(
        period("created_date").alias("period"), "ciudad", F.col("cafeteria").alias("vendor"), "para_llevar",
        F.when(customer != "", customer).alias("customer"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("monto_value").alias("gross"), F.sum("vendor_net").alias("vendor_net"))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c)

    cube = base.cube(*DIMENSIONS).agg(
        level.alias("level"), F.sum("orders").alias("orders"), total("gross"), total("vendor_net"),
        F.count_distinct("customer").alias("customers"))
    return cube.select("level", *DIMENSIONS, "orders", "gross", "vendor_net", "customers")


def _level_sql(kept: tuple[bool, ...]) -> str:
    names = [d for d, k in zip(DIMENSIONS, kept, strict=True) if k]
    values = ", ".join(d if k else f"NULL AS {d}" for d, k in zip(DIMENSIONS, kept, strict=True))
    return f"""SELECT '{",".join(names)}' AS level, {values}, count(*) AS orders,
  CAST(COALESCE(sum(m), 0) AS DECIMAL(28,3)) AS gross, CAST(COALESCE(sum(vendor_net), 0) AS DECIMAL(28,3)) AS vendor_net,
  count(DISTINCT customer) AS customers FROM o {"GROUP BY " + ", ".join(names) if names else "HAVING count(*) > 0"}"""


SALES_CUBE_SQL = f"""
WITH i AS (SELECT lower(trim(nombre)) AS k, arg_min(trim(ciudad), id) AS ciudad FROM instituciones
           WHERE nombre IS NOT NULL GROUP BY 1),
o AS (SELECT strftime(created_date, '%Y-%m') AS period, i.ciudad, cafeteria AS vendor, para_llevar, m, vendor_net,
             nullif(trim(documento_cliente), '') AS customer
      FROM ({COMPLETED_ORDERS_TYPED_SQL}) c LEFT JOIN i ON lower(trim(c.institucion)) = i.k)
{" UNION ALL ".join(_level_sql(kept) for kept in product([True, False], repeat=4))}
"""

"""What customers were charged per item, against the vendor's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.parsing import name_key
from comanda.operators.lookups import sized_for_broadcast
from comanda.plans.catalog import PRODUCTS_TYPED_SQL, products_typed
from comanda.plans.orders import ORDER_ITEMS_SQL, order_lines

CHARGE = "decimal(38,3)"


def price_ranges(products: DataFrame) -> DataFrame:
    """Per vendor and product name: the ``lowest`` and ``highest`` readable catalog price.

    Names are compared without case and surplus white space, accents included. A name listed
    more than once gives one range, so a lookup never multiplies rows.
    """
    typed = products_typed(products).where(F.col("precio_unitario").isNotNull())
    return typed.groupBy(F.col("cafeteria").alias("vendor"), name_key("nombre").alias("name_key")).agg(
        F.min("precio_unitario").alias("lowest"), F.max("precio_unitario").alias("highest"))


def item_price_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per vendor and product name: order lines charged below or above the catalog's range, and by how much.

    Lines without a price are counted as ``unpriced`` and not compared. Each line counts once,
    however often the catalog lists its product; lines of products without a readable price are left out.
    """
    lines = order_lines(orders, carry=["cafeteria"]).select(
        F.col("cafeteria").alias("vendor"), name_key("producto").alias("name_key"), "cantidad", "precio_unitario")
    priced = lines.join(sized_for_broadcast(price_ranges(products)), ["vendor", "name_key"])
    paid, amount = F.col("precio_unitario"), F.col("cantidad").cast("decimal(19,0)")
    below = (paid != 0) & (paid < F.col("lowest"))
    above = (paid != 0) & (paid > F.col("highest"))

    def total(which, difference) -> F.Column:
        return F.coalesce(F.sum(F.when(which, (amount * difference).cast("decimal(38,3)"))), F.lit(0)).cast(CHARGE)

    return priced.groupBy("vendor", "name_key", "lowest", "highest").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(paid == 0).alias("unpriced"),
        F.count_if(below).alias("below"), F.count_if(above).alias("above"),
        total(below, F.col("lowest") - paid).alias("undercharged"), total(above, paid - F.col("highest")).alias("overcharged"))


ITEM_PRICE_AUDIT_SQL = f"""
WITH ranges AS (
  SELECT cafeteria AS vendor, lower(trim(regexp_replace(nombre, '\\s+', ' ', 'g'))) AS name_key,
         min(precio_unitario) AS lowest, max(precio_unitario) AS highest
  FROM ({PRODUCTS_TYPED_SQL}) WHERE precio_unitario IS NOT NULL GROUP BY 1, 2
),
charged AS (
  SELECT cafeteria AS vendor, lower(trim(regexp_replace(producto, '\\s+', ' ', 'g'))) AS name_key,
         cantidad_raw AS n, precio_unitario AS paid
  FROM ({ORDER_ITEMS_SQL})
)
SELECT vendor, name_key, lowest, highest, count(*) AS lines, count(*) FILTER (WHERE paid = 0) AS unpriced,
       count(*) FILTER (WHERE paid <> 0 AND paid < lowest) AS below, count(*) FILTER (WHERE paid <> 0 AND paid > highest) AS above,
       CAST(COALESCE(sum(n * (lowest - paid)) FILTER (WHERE paid <> 0 AND paid < lowest), 0) AS DECIMAL(38,3)) AS undercharged,
       CAST(COALESCE(sum(n * (paid - highest)) FILTER (WHERE paid <> 0 AND paid > highest), 0) AS DECIMAL(38,3)) AS overcharged
FROM charged JOIN ranges USING (vendor, name_key) GROUP BY 1, 2, 3, 4
"""

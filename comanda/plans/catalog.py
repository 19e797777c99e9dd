"""Cleaning and summarising the catalog tables: products, ingredient options, institutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.duckdb_sql import money_sql
from comanda.functions.parsing import MONEY_TYPE, money, whole_number


def products_typed(products: DataFrame) -> DataFrame:
    """The product catalog with price (3 places, half-even) and stock (whole numbers) typed.

    Each column is converted only if present; unreadable values (``$ 12.500``,
    ``agotado``, empty) become null.
    """
    conversions = {}
    if "precio_unitario" in products.columns:
        conversions["precio_unitario"] = money("precio_unitario")
    if "cantidad_disponible" in products.columns:
        conversions["cantidad_disponible"] = whole_number("cantidad_disponible")
    return products.withColumns(conversions)


def product_stats(typed: DataFrame) -> DataFrame:
    """One row: products, products in stock, and mean, highest and lowest price to 3 places."""
    price = F.col("precio_unitario")
    r3 = lambda c: F.bround(c, 3).try_cast(MONEY_TYPE)
    return typed.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("cantidad_disponible") > 0).alias("in_stock"),
        r3(F.avg(price)).alias("mean_price"),
        r3(F.max(price)).alias("max_price"),
        r3(F.min(price)).alias("min_price"),
    )


def option_width(ingredients: DataFrame, column: str = "opciones") -> int:
    """The longest option list (null counts as 0): one number brought to the driver."""
    row = ingredients.agg(F.max(F.coalesce(F.array_size(column), F.lit(0))).alias("w")).first()
    return int(row["w"] or 0) if row else 0


def _option_columns(column: str, width: int) -> list[tuple[str, Column]]:
    cols = []
    for i in range(width):
        option = F.get(F.col(column), i)
        cols.append((f"opcion_{i + 1}_precio", F.bround(option.getField("precio"), 3).try_cast(MONEY_TYPE)))
        cols.append((f"opcion_{i + 1}_ingrediente", option.getField("ingrediente")))
    return cols


def ingredient_options_wide(ingredients: DataFrame, width: int | None = None, column: str = "opciones") -> DataFrame:
    """Replaces the option list with numbered ``opcion_{i}_precio`` / ``opcion_{i}_ingrediente`` columns.

    There are as many as the longest list (pass ``width`` to skip that pass);
    shorter lists are padded with nulls and prices keep 3 places.
    """
    dtype = ingredients.schema[column].dataType
    if not isinstance(dtype, T.ArrayType):
        # Options held as a single record or map are kept whole, as JSON text.
        if isinstance(dtype, (T.StructType, T.MapType)):
            return ingredients.withColumn(column, F.to_json(column))
        return ingredients
    width = option_width(ingredients, column) if width is None else width
    others = [c for c in ingredients.columns if c != column]
    return ingredients.select(*others, *[c.alias(n) for n, c in _option_columns(column, width)])


def option_fill_counts(ingredients: DataFrame, width: int | None = None, column: str = "opciones") -> DataFrame:
    """For each numbered option column, how many ingredient rows fill it (non-null).

    One aggregate over all columns at once, then an unpivot to one row per column.
    """
    width = option_width(ingredients, column) if width is None else width
    if width == 0:
        return ingredients.sparkSession.createDataFrame([], "column_name string, filled bigint")
    cols = _option_columns(column, width)
    counts = ingredients.agg(*[F.count(c).alias(n) for n, c in cols])
    return counts.unpivot([], [n for n, _ in cols], "column_name", "filled")


def city_activity_pivot(institutions: DataFrame) -> DataFrame:
    """Institutions per city as written, counted separately for inactive and active ones.

    A single pass with two conditional counts, so both columns always exist and
    are zero-filled; institutions with an unknown flag still make their city appear.
    """
    return (
        institutions.where(F.col("ciudad").isNotNull())
        .groupBy("ciudad")
        .agg(F.count_if(~F.col("is_active")).alias("inactive"), F.count_if(F.col("is_active")).alias("active"))
    )


def city_active_share(institutions: DataFrame) -> DataFrame:
    """Per city: inactive, active, total and percent active (1 place, half-even; null when no total)."""
    pivot = city_activity_pivot(institutions)
    total = F.col("inactive") + F.col("active")
    pct = F.when(total > 0, F.bround(F.col("active") * 100.0 / total, 1))
    return pivot.select("ciudad", "inactive", "active", total.alias("total"), pct.cast("double").alias("percent_active"))


PRODUCTS_TYPED_SQL = f"""
SELECT id, nombre, cafeteria, categoria, {money_sql('precio_unitario')} AS precio_unitario,
       CASE WHEN regexp_full_match(trim(cantidad_disponible), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             AND TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)) = floor(TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)))
            THEN TRY_CAST(TRY_CAST(trim(cantidad_disponible) AS DECIMAL(38,20)) AS BIGINT) END AS cantidad_disponible,
       descripcion
FROM productos
"""

PRODUCT_STATS_SQL = f"""
SELECT count(*) AS products, count(*) FILTER (WHERE cantidad_disponible > 0) AS in_stock,
       CAST(round_even(avg(precio_unitario), 3) AS DECIMAL(18,3)) AS mean_price,
       CAST(max(precio_unitario) AS DECIMAL(18,3)) AS max_price,
       CAST(min(precio_unitario) AS DECIMAL(18,3)) AS min_price
FROM ({PRODUCTS_TYPED_SQL})
"""

CITY_ACTIVITY_PIVOT_SQL = """
SELECT ciudad, count(*) FILTER (WHERE NOT is_active) AS inactive, count(*) FILTER (WHERE is_active) AS active
FROM instituciones WHERE ciudad IS NOT NULL GROUP BY 1
"""

CITY_ACTIVE_SHARE_SQL = f"""
SELECT ciudad, inactive, active, inactive + active AS total,
       CAST(CASE WHEN inactive + active > 0 THEN round_even(active * 100.0 / (inactive + active), 1) END AS DOUBLE)
         AS percent_active
FROM ({CITY_ACTIVITY_PIVOT_SQL})
"""

OPTION_FILL_COUNTS_SQL = """
WITH w AS (SELECT max(COALESCE(len(opciones), 0)) AS w FROM ingredientes),
idx AS (SELECT unnest(range(1, (SELECT w FROM w) + 1)) AS i)
SELECT 'opcion_' || i || '_precio' AS column_name,
       (SELECT count(*) FROM ingredientes WHERE len(opciones) >= i AND opciones[i].precio IS NOT NULL) AS filled
FROM idx
UNION ALL
SELECT 'opcion_' || i || '_ingrediente',
       (SELECT count(*) FROM ingredientes WHERE len(opciones) >= i AND opciones[i].ingrediente IS NOT NULL)
FROM idx
"""

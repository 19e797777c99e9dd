"""Interactive search over any snapshot table, sorted and cut into pages.

A row matches when any of its cells, as text, matches the search pattern
(a Java regular expression) ignoring case under Unicode rules, so ``PIÑA`` finds
``piña``; null cells never match and an empty pattern keeps every row. The page
is a bounded top-k with an offset (``TakeOrderedAndProject``): each task keeps
only its best ``(page + 1) * size`` rows, the whole match list is never sorted
or brought to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.sources.schemas import TABLE_SCHEMAS


def search_rows(df: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Rows where some column's text matches ``term`` (case-insensitive, Unicode-aware)."""
    if not term:
        return df
    pattern = "(?iu)" + (re.escape(term) if literal else term)
    hits = [F.coalesce(F.col(c).cast("string").rlike(pattern), F.lit(False)) for c in df.columns]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return df.where(cond)


def _order(df: DataFrame, sort: list[tuple[str, str]]) -> list[Column]:
    keys = [F.desc_nulls_last(c) if d.lower().startswith("desc") else F.asc_nulls_last(c) for c, d in sort]
    return keys + [F.asc_nulls_last(c) for c in df.columns]


def sorted_page(df: DataFrame, sort: list[tuple[str, str]], page: int = 0, size: int = 10) -> DataFrame:
    """Page ``page`` (from 0) of ``size`` rows, ordered by ``sort`` (nulls last), ties by every column.

    ``position`` is each row's 1-based place in the whole ordered list.
    """
    order = _order(df, sort)
    rows = df.orderBy(*order).offset(page * size).limit(size)
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)).cast("bigint")
    return rows.select(*df.columns, position.alias("position")).orderBy("position")


def table_search_page(df: DataFrame, term: str | None, sort: list[tuple[str, str]], page: int = 0,
                      size: int = 10, literal: bool = False) -> DataFrame:
    """Searches ``df`` for ``term`` and returns one sorted page of the matches."""
    return sorted_page(search_rows(df, term, literal), sort, page, size)


def _search_sql(table: str, term: str, sort: list[tuple[str, str]], page: int, size: int) -> str:
    cols = [f.name for f in TABLE_SCHEMAS[table].fields]
    cond = " OR ".join(f"COALESCE(regexp_matches(CAST({c} AS VARCHAR), '{term}', 'i'), false)" for c in cols)
    order = ", ".join(
        [f"{c} {'DESC' if d.lower().startswith('desc') else 'ASC'} NULLS LAST" for c, d in sort]
        + [f"{c} ASC NULLS LAST" for c in cols]
    )
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS position FROM {table} WHERE {cond}) "
        f"WHERE position > {page * size} AND position <= {(page + 1) * size}"
    )


# The default search: orders mentioning "piña" in any column, newest creation text first, first page of 10.
DEFAULT_SEARCH = {"table": "ordenes", "term": "piña", "sort": [("fecha_creacion", "desc")], "page": 0, "size": 10}
TABLE_SEARCH_PAGE_SQL = _search_sql(**DEFAULT_SEARCH)

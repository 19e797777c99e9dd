"""Comparing a Spark result with a DuckDB restatement over the same snapshot tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import TABLES


def duckdb_rows(source_dir: str, sql: str, params: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for k, v in (params or {}).items():
        sql = sql.replace(f":{k}", v)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, source_dir: str, sql: str, params: dict[str, str] | None = None,
                     columns: list[str] | None = None) -> int:
    """Asserts the Spark result and the SQL give the same multiset of rows; returns the row count."""
    cols, expected = duckdb_rows(source_dir, sql, params)
    columns = columns or spark_df.columns
    assert [c for c in columns] == [c for c in cols if c in columns] or set(columns) <= set(cols), (columns, cols)
    idx = [cols.index(c) for c in columns]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        same = len(g) == len(e) and all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
            for a, b in zip(g, e)
        )
        assert same, f"\nspark: {g}\nsql:   {e}"
    return len(got)

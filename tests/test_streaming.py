"""Streaming queries: after all input, and across a restart, they equal the batch reports."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comanda.operators.orders import completed_distinct, with_fees, with_times
from comanda.sources.schemas import ORDERS
from comanda.streaming import orders as ST
from comanda.sources.tables import read_table


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Writes the order table as ``parts`` files, in row order, and returns their paths."""
    table = pq.read_table(os.path.join(source, "ordenes.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_no_completed_order_is_too_late_for_the_clean_table(spark, tmp_path):
    source = str(tmp_path / "orders")
    for n, day in enumerate(["2099-01-01", "2024-05-01", "2023-01-01", "2024-05-01"]):  # made-up orders
        row = {"id_orden": f"o{n % 3}", "fecha_creacion": f"{day}T10:00:00", "orden_completada": "Completada", "monto": "1"}
        spark.createDataFrame([tuple(row.get(f.name) for f in ORDERS.fields)], ORDERS).coalesce(1).write.mode("append").parquet(source)
    got = ST.streaming_completed_orders_sink(spark, source, str(tmp_path / "work"), 1)
    assert sorted(r["id_orden"] for r in got.collect()) == ["o0", "o1", "o2"]


def test_hourly_stream_equals_batch(spark, small_dir, tmp_path):
    got = ST.streaming_hourly_orders(spark, os.path.join(small_dir, "ordenes.parquet"), str(tmp_path / "w"))
    orders = read_table(spark, small_dir, "ordenes")
    rows = with_fees(with_times(completed_distinct(orders))).where(
        F.col("created_at").isNotNull() & F.col("cafeteria").isNotNull())
    want = rows.groupBy(F.col("cafeteria").alias("vendor"), F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("monto_value"), F.lit(0)).cast("decimal(28,3)").alias("gross"))
    assert _rows(got) == _rows(want)
    assert os.path.isdir(str(tmp_path / "w" / "checkpoint"))


def test_clean_sink_once_per_order(spark, small_dir, tmp_path):
    staged = str(tmp_path / "staged")
    paths = _split(small_dir, staged, 3)
    live = tmp_path / "live"
    live.mkdir()
    os.link(paths[0], live / "a.parquet")
    work = str(tmp_path / "w")
    ST.streaming_completed_orders_sink(spark, str(live), work)
    os.link(paths[1], live / "b.parquet")
    os.link(paths[2], live / "c.parquet")
    got = ST.streaming_completed_orders_sink(spark, str(live), work)
    assert got.count() == got.select("id_orden").distinct().count()
    orders = read_table(spark, small_dir, "ordenes")
    from comanda.functions.parsing import is_completed, money, order_timestamp
    good = orders.where(is_completed("orden_completada") & money("monto").isNotNull()
                        & order_timestamp("fecha_creacion").isNotNull())
    assert got.count() == good.select("id_orden").distinct().count()
    bad = orders.where(is_completed("orden_completada")).count() - good.count()
    assert spark.read.parquet(os.path.join(work, "quarantine")).count() == bad

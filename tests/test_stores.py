"""The settlement store's rerun semantics and the nightly run's manifest."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from comanda import jobs
from comanda.plans import catalog as C
from comanda.plans import orders as O
from comanda.plans import reports as R
from comanda.sources.sinks import current_run
from comanda.sources.tables import read_table


def test_a_stopped_run_leaves_the_last_bundles(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "bundles")
    manifest = jobs.batch_report_run(spark, odd_dir, output_dir=out).collect()
    last = current_run(spark, out)
    monkeypatch.setattr(C, "product_stats", lambda products: products.select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        jobs.batch_report_run(spark, odd_dir, output_dir=out)
    assert current_run(spark, out) == last
    for r in manifest:
        assert spark.read.parquet(f"{last}/{r['bundle']}/{r['dataset']}").count() == r["rows"]
    orders = read_table(spark, odd_dir, "ordenes")
    rows = {r["dataset"]: r["rows"] for r in manifest}
    assert rows["order_lines"] == O.order_lines(orders).count() and rows["completed_orders"] == O.completed_orders(orders).count()
    stored = spark.read.parquet(f"{last}/orders/daily_orders")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, R.daily_orders(orders).collect()))

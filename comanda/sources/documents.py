"""Exports of a document store: items as JSON lines that hold only the fields they have.

Restoring needs no inference. Every table's columns and types are declared, so a field that
no item carries is still there, text stays text and amounts keep their decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.sources.schemas import TABLE_SCHEMAS
from comanda.sources.sinks import read_dataset, write_dataset
from comanda.sources.tables import load_catalog


def write_items(table: DataFrame, path: str) -> None:
    """Writes each row as one JSON item without its null fields, also inside nested records; null list elements stay."""
    item = F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns]), {"ignoreNullFields": "true"})
    write_dataset(table.select(item.alias("value")), path, "text")


def read_items(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The items of an export as a table with ``schema``; fields that an item lacks are null, others are left out.

    A line that is no JSON item stops the job, so no row is lost unseen.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def field_counts(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: ``items``, its rows, and ``present``, those where the column isn't null."""
    counted = table.agg(F.count(F.lit(1)).alias("_items"), *[F.count(f"`{c}`").alias(c) for c in table.columns])
    return counted.unpivot("_items", [f"`{c}`" for c in table.columns], "column_name", "present").select(
        F.lit(name).alias("table_name"), "column_name", F.col("_items").alias("items"), "present")


def restore_tables(spark: SparkSession, export_dir: str, target_dir: str) -> DataFrame:
    """Restores every table of an export into ``target_dir``, and returns how often each field occurs there."""
    report = None
    for name, schema in TABLE_SCHEMAS.items():
        path = f"{target_dir.rstrip('/')}/{name}.parquet"
        write_dataset(read_items(spark, f"{export_dir.rstrip('/')}/{name}.json", schema), path)
        counts = field_counts(read_dataset(spark, path, schema), name)
        report = counts if report is None else report.unionByName(counts)
    return report


def export_tables(spark: SparkSession, source_dir: str, export_dir: str) -> None:
    """Exports all tables of a snapshot as items."""
    for name, table in load_catalog(spark, source_dir, register=False).items():
        write_items(table, f"{export_dir.rstrip('/')}/{name}.json")


# How often each field occurs, from the snapshot itself.
FIELD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS items, count({field.name}) AS present FROM {name}"
    for name, schema in TABLE_SCHEMAS.items() for field in schema.fields)

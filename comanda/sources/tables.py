"""Reading the raw snapshot tables.

A snapshot folder holds one dataset per logical table, named after it
(``ordenes.parquet``, ``cafeterias.parquet``, ...). Tables are read with their
declared schema, so Spark skips inference, prunes columns and pushes filters into
the scan, and a declared column that a snapshot lacks comes back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.sources.schemas import LOG_SCHEMAS, TABLE_SCHEMAS

EXTENSIONS = {"parquet": "parquet", "json": "json", "orc": "orc"}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one logical table inside a snapshot folder."""
    return f"{source_dir.rstrip('/')}/{name}.{EXTENSIONS[fmt]}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
               limit: int | None = None) -> DataFrame:
    """Reads one snapshot table with its declared schema.

    ``limit`` bounds the scan for a preview; 0 or None reads every row.
    """
    reader = spark.read.format(fmt)
    schema = TABLE_SCHEMAS.get(name) or LOG_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(table_path(source_dir, name, fmt))
    return df.limit(limit) if limit else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a scan that arrived in fewer splits than the cluster has task slots.

    A snapshot written as one large row group is read by one task, which would
    then parse every row alone. Such a scan is dealt round-robin over
    ``min_partitions`` (default: the default parallelism); a scan that is already
    split at least that finely (any large table) is left exactly as it is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_ragged(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Reads records whose keys differ from one to the next; absent keys become null.

    JSON inference takes the union of keys; Parquet parts with different columns
    are merged with ``mergeSchema``.
    """
    if fmt == "parquet":
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.read.format(fmt).load(path)


def load_catalog(spark: SparkSession, source_dir: str, names: list[str] | None = None,
                 fmt: str = "parquet", register: bool = True) -> dict[str, DataFrame]:
    """Reads the named tables (all seven by default) and registers each as a temp view."""
    tables = {}
    for name in names or list(TABLE_SCHEMAS):
        df = read_table(spark, source_dir, name, fmt)
        if register:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables

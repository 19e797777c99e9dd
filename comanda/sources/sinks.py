"""Writing report datasets and reading them back.

Every write goes through Spark's committer: output becomes visible only when the
job commits, so a stopped or failed run leaves no partial dataset behind, and a
rerun simply writes again. Partitioned stores are overwritten one partition at a
time (dynamic partition overwrite), so rewriting a month or a vendor leaves every
other partition as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output: the session's checkpoint directory, else its warehouse folder."""
    checkpoints = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return choose_work_dir(spark.sparkContext.master, checkpoints, spark.conf.get("spark.sql.warehouse.dir"))


def choose_work_dir(master: str, checkpoints: str | None, warehouse: str) -> str:
    """``checkpoints``, or where it is unset ``warehouse``.

    On a cluster, a warehouse on the local disk (Spark's default) is an error: every
    executor would write to its own disk, and later reads would miss those files.
    """
    on_one_machine = master == "local" or master.startswith("local[")
    if not checkpoints and not on_one_machine and warehouse.startswith(("file:", "/", "spark-warehouse")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (checkpoints or warehouse).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder, for one run's output."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  mode: str = "errorifexists", replace_partitions: bool = False,
                  max_records_per_file: int | None = None, options: dict[str, str] | None = None) -> None:
    """Writes ``df`` to ``path``.

    By default an existing dataset at ``path`` is an error, never silently
    replaced; ``mode="overwrite"`` replaces it, for outputs whose purpose is to
    be rewritten. ``replace_partitions`` (with ``overwrite``) replaces only the
    partitions present in ``df``. ``max_records_per_file`` splits a large
    partition into several files so one hot key is written by many tasks in
    parallel. ``options`` are the format's own.
    """
    if replace_partitions:
        mode = "overwrite"
    writer = df.write.mode(mode).format(fmt).options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)


def start_run(base: str) -> str:
    """A new folder under ``base`` for one run's output; readers don't see it before :func:`finish_run`."""
    return f"{base.rstrip('/')}/runs/{uuid.uuid4().hex}"


FINISHED = T.StructType([T.StructField("number", T.LongType()), T.StructField("run", T.StringType())])


def finish_run(spark: SparkSession, base: str, run: str) -> None:
    """Makes ``run`` the current output of ``base`` in one step; a run stopped before leaves the last one current.

    Older runs stay until their owner removes them, so readers of one can finish.
    """
    log = f"{base.rstrip('/')}/finished"
    last = read_or_empty(spark, log, FINISHED).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, run.rsplit("/", 1)[1])], FINISHED).coalesce(1).write.mode("append").parquet(log)


def current_run(spark: SparkSession, base: str) -> str | None:
    """The folder of the last finished run under ``base``, if any."""
    last = read_or_empty(spark, f"{base.rstrip('/')}/finished", FINISHED).agg(F.max(F.struct("number", "run"))["run"]).first()[0]
    return last and f"{base.rstrip('/')}/runs/{last}"


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Reads a written dataset with an explicit schema, partition columns included.

    With the schema given, partition values keep their text: key ``07`` stays ``07``.
    """
    return spark.read.schema(schema).format(fmt).options(**options or {}).option("basePath", path).load(path)


def _status(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path) if fs.exists(jvm_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    status = _status(spark, path)
    return status is not None and status.isFile()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Like :func:`read_dataset`, but an absent dataset reads as no rows with ``schema``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_dataset(spark, path, schema, fmt)


def path_overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one location lies inside the other (or they are the same), however each is written."""

    def qualified(path: str) -> str:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        uri = fs.makeQualified(jvm_path).toUri().normalize()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"

    a_, b_ = qualified(a), qualified(b)
    return a_.startswith(b_) or b_.startswith(a_)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cuts ``df``'s lineage by writing it as a Parquet table in shared storage and reading it back.

    The table goes under the session's checkpoint folder when one is set (else
    the shared work folder), so it survives the loss of any executor; the data is
    computed once, and later steps read it column by column.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

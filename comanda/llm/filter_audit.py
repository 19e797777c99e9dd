"""What document filters remove in every order they could run in, and what each removes needlessly.

Each filter's failing rows are stored as a table of row ids. A semi join with such a table
gives the rows that its filter removes, an anti join the survivors; the next filter splits
both. After the last one every row lies with those that fail just the same filters, so few
counts tell the survivors behind any prefix of any order, without a join for each order.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.operators.lookups import join_hot_split
from comanda.sources.sinks import fresh_dir, materialize, read_dataset, write_dataset

SPACE = r"[\x20\x09-\x0D]+"
SIGNS = "[#$%&*|]"
HOT_SHARE = 0.001  # a text with more of the rows is joined where its rows lie; at most 1,000 exist
COUNTS = ["kept", "good", "toxic"]


def text_checks(text: str = "text") -> dict[str, Column]:
    """Conditions that a poor text meets: A few words, B repeated words, C capitals, D signs.

    Words are runs of anything but white space. A null text is empty: it has too few words
    and nothing else wrong.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    distinct = F.size(F.array_distinct(words))
    return {
        "A": F.size(words) < 200,
        "B": distinct * 100 < F.size(words) * 50,
        "C": F.regexp_count(whole, F.lit("[A-Z]")) * 100 > F.length(whole) * 2,
        "D": whole.rlike(SIGNS),
    }


def copies(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """The ``rows`` whose ``digest`` a row with a smaller ``key`` also has; without a key a row is no copy.

    Only digests with two keys or more are joined back. Those that very many rows share
    stay where they lie.
    """
    first = rows.groupBy(digest).agg(F.min(key).alias("_least"), F.max(key).alias("_most"), F.count(F.lit(1)).alias("_rows"))
    first = materialize(first.where("_least < _most").drop("_most"), "repeated-texts")
    hot = first.where(F.col("_rows") > rows.count() * HOT_SHARE)
    return join_hot_split(rows, first.drop("_rows"), digest, hot).where(F.col(key) > F.col("_least")).drop("_least")


def failing_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> tuple[DataFrame, DataFrame]:
    """Stores the rows to audit (``row``, ``id``, ``part``) and the failing-row table of each filter.

    The second table holds ``row`` and ``filter`` and is partitioned by filter, so one filter's
    rows are read alone. Filters A to D are :func:`text_checks`; E fails copies of another
    row's text. Texts are read once. A null ``part`` is the empty one.
    """
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in text_checks(text).items()]))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"), digest.alias("digest"),
    ), "audited-rows")
    ids = rows.select("row", F.explode("failed").alias("filter")).unionByName(
        copies(rows.select("row", "id", "digest"), "id", "digest").select("row", F.lit("E").alias("filter")))
    tables = fresh_dir(docs.sparkSession, "failing-rows")
    write_dataset(ids, tables, partition_by=["filter"])
    return rows.select("row", "id", "part"), read_dataset(docs.sparkSession, tables, ids.schema)


def _split(rows: DataFrame, ids: DataFrame, key: str, mark: str, value: int) -> DataFrame:
    """``rows`` with ``value`` added to ``mark`` where ``key`` is among ``ids``; stored, since the next split reads it twice."""
    found = rows.join(ids, key, "left_semi").withColumn(mark, F.col(mark) + F.lit(value))
    return materialize(found.unionByName(rows.join(ids, key, "left_anti")), "split-rows")


def _steps(filters: str) -> Column:
    """Every step of every order: the filters before it and with it as bits, and its own bit."""
    steps = []
    for order in permutations(filters):
        before = 0
        for number, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            steps.append({"filter_order": "".join(order), "step": number, "bit": bit, "before": before, "after": before | bit})
            before |= bit
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int,after:int>>")


def audit_filters(rows: DataFrame, failing: DataFrame, good: DataFrame, toxic: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row for each part, order of ``filters`` and step, with what the step keeps, removes and wastes.

    ``rows`` has a unique ``row``, an ``id`` and a ``part``; ``failing`` names rows with the
    ``filter`` that they fail; ``good`` and ``toxic`` hold the ``id`` of labelled rows. Counts
    within the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter,
    removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``: what the filter removes, summed over all orders. The
    result grows with the factorial of the number of filters. No rows give no rows.
    """
    split = rows.select("row", "id", "part", *[F.lit(0).alias(c) for c in ("fails", "good", "toxic")])
    for place, name in enumerate(filters):
        split = _split(split, failing.where(F.col("filter") == name).select("row"), "row", "fails", 1 << place)
    split = _split(_split(split, good.select("id"), "id", "good", 1), toxic.select("id"), "id", "toxic", 1)
    cells = split.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    every = (1 << len(filters)) - 1
    passed = F.filter(F.sequence(F.lit(0), F.lit(every)), lambda s: s.bitwiseAND(F.col("fails")) == 0)
    survivors = cells.select("part", F.explode(passed).alias("prefix"), *COUNTS).groupBy("part", "prefix").agg(
        *[F.sum(c).alias(c) for c in COUNTS])
    behind = survivors.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("prefix", F.struct(*COUNTS)))).alias("behind"))

    def count(prefix: Column, what: str = "kept") -> Column:
        return F.coalesce(F.try_element_at("behind", prefix)[what], F.lit(0).cast("long"))

    step = behind.select("part", "behind", F.inline(_steps(filters)))
    before, after, bit = F.col("before"), F.col("after"), F.col("bit")
    removed = count(before) - count(after)
    counted = step.select(
        "part", "filter_order", "step", "bit", count(after).alias("kept"), removed.alias("removed"),
        (count(F.lit(0)) - count(bit) - removed).alias("redundant"),
        (count(F.lit(every) - bit) - count(F.lit(every))).alias("unique_fails"),
        (count(before, "good") - count(after, "good")).alias("good_lost"),
        (count(before, "toxic") - count(after, "toxic")).alias("toxic_lost"))
    everywhere = F.sum("removed").over(Window.partitionBy("part", "bit"))  # a filter stands in each order once
    return counted.withColumn("shapley", everywhere).drop("bit")


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five filters over all documents, per source, with the labelled documents that each step loses."""
    rows, failing = failing_rows(spark.read.parquet(f"{source_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").withColumnRenamed("doc_id", "id")
    return audit_filters(rows, failing, labels.where("quality = 1"), labels.where("toxic = 1"))

"""Exact duplicates among documents, found without moving the documents that have none.

Two passes share a Bloom filter. The first hashes every text to a few positions of a bit
table and sets the bits that two or more rows have hit. The second tests each row: one
with a bit unset is certainly unique and passes straight through; only the few others are
grouped by their text's digest. A false alarm costs a little shuffling, never a wrong result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.lookups import join_hot_split
from comanda.sources.sinks import materialize

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 28  # some 100 MB to broadcast; a larger corpus gets more false alarms, not a larger filter
HOT_SHARE = 0.001          # a group with more of the rows is joined where its rows lie; at most 1,000 exist


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a text with only A-Z lower-cased; a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def _positions(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(salt)), F.lit(bits)) for salt in (1, 2)]


def repeat_filter(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """The filter's words of 64 bits that have any bit set: ``word`` and ``seen``."""
    hit = digests.select(F.explode(F.array(*_positions(F.col(digest), bits))).alias("at"))
    hit = hit.groupBy("at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.expr("shiftleft(1L, cast(at % 64 AS INT))")
    return hit.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("seen"))


def split_by_filter(rows: DataFrame, digest: str, filter_words: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may repeat, and ``rows`` that certainly don't, each with all its columns."""
    tested = rows
    for k, at in enumerate(_positions(F.col(digest), bits)):
        words = F.broadcast(filter_words.select(F.col("word").alias(f"_word{k}"), F.col("seen").alias(f"_seen{k}")))
        tested = tested.withColumn(f"_at{k}", at).join(words, F.floor(F.col(f"_at{k}") / 64) == F.col(f"_word{k}"), "left")
    hit = F.lit(True)
    for k in range(2):
        hit &= F.coalesce(F.expr(f"getbit(_seen{k}, _at{k} % 64)") == 1, F.lit(False))
    return tested.where(hit).select(rows.columns), tested.where(~hit).select(rows.columns)


def _filter_of(digests: DataFrame, digest: str) -> tuple[DataFrame, int, int]:
    rows = digests.count()
    bits = min(MAX_FILTER_BITS, 1 << max(10, (rows * BITS_PER_ROW).bit_length()))
    return materialize(repeat_filter(digests, digest, bits), "repeat-filter"), bits, rows


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same but for the case of A-Z; null equals the
    empty text. Of equal texts the row with the greatest key stays; ``keep_id`` names
    it. Rows repeated with that same key are all marked as kept. Other columns are
    ignored, and no rows give no rows.
    """
    digests = materialize(docs.select(F.col(key), text_digest(text).alias("text_sha256")), "digests")
    words, bits, rows = _filter_of(digests, "text_sha256")
    maybe, alone = split_by_filter(digests, "text_sha256", words, bits)
    groups = materialize(maybe.groupBy("text_sha256").agg(
        F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    hot = groups.where(F.col("group_size") > rows * HOT_SHARE).select("text_sha256")
    found = join_hot_split(maybe, groups, "text_sha256", hot)
    single = alone.select("*", F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return found.unionByName(single).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each text: the one with the greatest key, all its columns unchanged.

    Texts are compared as in :func:`duplicate_groups`. Rows that the filter clears are
    never shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), text_digest(text).alias("digest"))
    words, bits, _ = _filter_of(materialize(rows.select("digest"), "digests"), "digest")
    maybe, alone = split_by_filter(rows, "digest", words, bits)
    slim = maybe.groupBy("digest").agg(F.max("key").alias("keep"))
    stay = maybe.join(slim, (maybe["digest"] == slim["digest"]) & maybe["key"].eqNullSafe(slim["keep"]), "left_semi")
    return stay.dropDuplicates(["digest"]).unionByName(alone).select("row.*")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))

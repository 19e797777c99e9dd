"""Token counts of documents without encoding them: every distinct piece of text is counted once.

A piece is a word with the white space before it. The corpus is first reduced to its
distinct pieces; each is encoded once to learn how many tokens it makes. The count of a
document is then the sum over its pieces, frequent pieces looked up where the document
lies and rare ones joined, so only rare pieces move between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.pretokens import cut_pieces, read_encoder, tokenizer_file
from comanda.llm.text_blocks import binary_array, blocks
from comanda.sources.sinks import materialize

FREQUENT_PIECES = 400_000  # pieces whose counts every task gets: some 10 MB, however large the corpus


def piece_counts(docs: DataFrame, encoder, text: str = "text") -> DataFrame:
    """Every distinct piece of the texts: ``piece``, ``uses`` (how often it occurs) and ``tokens``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            coded = binary_array(block.data, cut_pieces(block.data, block.offsets)[0]).dictionary_encode()
            uses = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.binary()), pa.array(uses)], ["piece", "uses"])

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder.value.piece_ids(batch.column("piece").to_pylist())
            tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens)], ["piece", "uses", "tokens"])

    pieces = docs.select(F.col(text).alias("text")).mapInArrow(distinct, "piece binary, uses long")
    pieces = pieces.groupBy("piece").agg(F.sum("uses").alias("uses"))
    return pieces.mapInArrow(sized, "piece binary, uses long, tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent_pieces: int = FREQUENT_PIECES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_bytes`` (of its UTF-8 text) and ``n_tokens``, as encoding it whole would give.

    A null or empty text has 0 of both. Rows sharing a key are added up into one;
    other columns are ignored. ``frequent_pieces`` bounds what is sent to every task
    and changes no result.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(read_encoder(tokenizer_path))
    pieces = materialize(piece_counts(docs, encoder, text), "piece-counts")
    top = pieces.orderBy(F.desc("uses"), "piece").limit(frequent_pieces).select("piece", "tokens").toArrow()
    known = spark.sparkContext.broadcast((top["piece"].combine_chunks().cast(pa.large_binary()),
                                          np.append(top["tokens"].to_numpy(), 0)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, tokens = known.value
        for block in blocks(batches):
            keys = block.rows.column("key")
            places, first = cut_pieces(block.data, block.offsets)
            coded = binary_array(block.data, places).dictionary_encode()
            at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            found = pc.fill_null(pc.index_in(coded.dictionary, frequent), -1).to_numpy(zero_copy_only=False)
            sums = np.concatenate([[0], np.cumsum(tokens[found[at]])])[first]
            # One row per document with the sum so far. Its piece, a byte that no UTF-8 text
            # holds before the key, joins with nothing and spreads these rows evenly.
            own = pa.array([b"\xff%d" % (k or 0) for k in keys.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys, own, pa.array(np.diff(sums)), pa.array(np.diff(block.offsets))], names)
            rare = np.flatnonzero(found[at] < 0)
            if len(rare):
                doc = np.searchsorted(first, rare, side="right") - 1
                pairs, times = np.unique(doc * len(found) + at[rare], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(pairs // len(found))),
                     coded.dictionary.take(pa.array(pairs % len(found))).cast(pa.binary()),
                     pa.array(times), pa.array(np.zeros(len(times), np.int64))], names)

    names = ["key", "piece", "n", "n_bytes"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.mapInArrow(summed, f"key {rows.schema['key'].dataType.simpleString()}, piece binary, n long, n_bytes long")
    return (
        rows.join(pieces.select("piece", "tokens"), "piece", "left")
        .groupBy(F.col("key").alias(key))
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"))
    )


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

"""Packing documents into training sequences so that related documents lie together.

Every document becomes a vector: its token ids are hashed to random directions in a few
dimensions and averaged. A Hilbert curve through that space visits near points one after
another. Documents are ordered along the curve and laid end to end, and the result is cut
into sequences of equal length, so only the very last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.pretokens import KNOWN_PIECES, read_encoder, tokenizer_file
from comanda.llm.text_blocks import BLOCK_BYTES, blocks, mixed
from comanda.operators.ranks import range_partitioned
from comanda.sources.sinks import materialize

DIMENSIONS = 5
CURVE_BITS = 12  # per dimension; the key needs DIMENSIONS * CURVE_BITS bits, 63 at most


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of ``points``, rows of whole coordinates below ``2 ** bits``.

    After Skilling, "Programming the Hilbert curve" (2004): undo the rotations of each
    level from the top, then read the Gray code off the interleaved bits.
    """
    axes = [np.array(axis, np.int64) for axis in points.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            high = (axes[axis] & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = axes[0] ^ np.where(high, below, swap)
            axes[axis] = axes[axis] ^ swap if axis else axes[0]
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ turn) >> level) & 1)
    return keys


def document_points(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each document's averaged direction, scaled to whole coordinates of the curve's cube.

    Averages of many random directions shrink with the root of the document's
    length, so they are scaled by it; the normal distribution's shape then fills the
    cube evenly.
    """
    few = np.arange(1 << 16, dtype=np.uint64)  # ids beyond it share a direction with an earlier one
    at = ids & 0xFFFF
    out = np.zeros((len(starts) - 1, DIMENSIONS), np.int64)
    size = np.maximum(np.diff(starts), 1)
    for axis in range(DIMENSIONS):
        signs = (mixed(few * np.uint64(DIMENSIONS) + np.uint64(axis + 1)) >> np.uint64(63)).astype(np.float32) * 2 - 1
        sums = np.concatenate([[0], np.cumsum(signs[at], dtype=np.float64)])
        spread = (sums[starts[1:]] - sums[starts[:-1]]) / size
        out[:, axis] = (np.tanh(4 * spread) + 1) / 2 * ((1 << CURVE_BITS) - 1)
    return out


def pack_sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text", known_pieces: int = KNOWN_PIECES,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Packs whole texts, each followed by ``end_id``, into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``key``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    A sequence is its pieces in order of ``offset``. Documents equal in content lie
    side by side, ordered by ``key``. A null or empty text gives the end id alone;
    rows sharing a key are packed separately; other columns are ignored; no documents
    give no pieces. ``known_pieces`` (remembered by a worker) and ``block_bytes`` (of text encoded
    at once) trade a worker's memory for speed; the result is the same.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(read_encoder(tokenizer_path, known_pieces))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=block_bytes):
            ids, starts = encoder.value.encode(block.data, block.offsets, end_id)
            curve = hilbert_keys(document_points(ids, starts), CURVE_BITS)
            small = ids.astype("<u2") if int(ids.max()) < 1 << 16 else ids
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), block.rows.column("row"), pa.array(curve), pa.array(np.diff(starts)),
                 pa.array([small[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())],
                ["key", "row", "curve", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, size = (batch.column(c).to_numpy() for c in ("place", "doc_tokens"))
            first = place // length
            pieces = (place + size - 1) // length - first + 1
            doc = np.repeat(np.arange(len(place)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces - first, pieces)
            start = np.maximum(sequence * length - place[doc], 0)
            end = np.minimum((sequence + 1) * length - place[doc], size[doc])
            texts = [np.frombuffer(x, f"<u{len(x) // n}").astype("<u4")
                     for x, n in zip(batch.column("ids").to_pylist(), size, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(doc)), pa.array(start), pa.array(end - start),
                 pa.array([texts[d][a:b].tobytes() for d, a, b in zip(doc, start, end, strict=True)], pa.binary()),
                 pa.array(size[doc]), pa.array(sequence), pa.array(place[doc] + start - sequence * length)],
                [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["key"].dataType.simpleString()
    stored = materialize(rows.mapInArrow(coded, f"key {kind}, row long, curve long, doc_tokens long, ids binary"), "coded")

    # Where each document begins when all are laid end to end along the curve: a running sum
    # within range partitions, which split equal documents too, plus the totals of earlier ones.
    order = ["curve", "key", "row"]
    along = range_partitioned(stored.select(*order, "doc_tokens"), order)
    totals = along.groupBy("_part").agg(F.sum("doc_tokens").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    totals = totals.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    places = along.join(F.broadcast(totals), "_part").select(
        "row", (F.col("_before") + F.sum("doc_tokens").over(inside) - F.col("doc_tokens")).alias("place"))
    return stored.join(places, "row").select("key", "place", "doc_tokens", "ids").mapInArrow(
        cut, f"{key} {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece with its ids' checksum."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = pack_sequences(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

"""A compact on-disk form of a tokenised corpus: token ids split into planes and compressed.

The store is a folder of two Parquet datasets. ``chunks`` holds the ids of some whole
documents per row. A chunk's ids are cut into blocks of fixed size; each block is
transposed, so that all lowest bytes (or bits) come first, then all second lowest and so
on, and each such plane is compressed by zstandard. High planes are almost constant and
take next to no room. ``index`` tells for every chunk which documents and which stretch of
the corpus it holds and how large it is, so that a reader finds a position without
opening the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.pretokens import read_encoder, tokenizer_file
from comanda.llm.text_blocks import blocks
from comanda.sources.sinks import fresh_dir

BLOCK_IDS = 16_384   # ids transposed together
CHUNK_IDS = 262_144  # a chunk is closed once it holds so many ids; a document is never split

_CHUNK_SCHEMA = """shard int, chunk int, first_id long, n_ids long, doc_ids array<bigint>,
    doc_tokens array<bigint>, plane_ends array<int>, planes binary"""


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The planes of one block of unsigned 32-bit ids, lowest first: 4 of bytes or 32 of bits."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [plane.tobytes() for plane in raw.T]
    bits = np.unpackbits(raw, axis=1, bitorder="little")
    return [np.packbits(plane, bitorder="little").tobytes() for plane in bits.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that :func:`to_planes` has split, whichever planes it made."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def pack_ids(ids: np.ndarray, plane_bits: int = 8) -> tuple[bytes, list[int]]:
    """All blocks of ``ids`` as compressed planes in one byte string, and where each plane ends."""
    import zstandard

    press = zstandard.ZstdCompressor(level=1)
    parts = [press.compress(plane) for first in range(0, len(ids), BLOCK_IDS)
             for plane in to_planes(ids[first:first + BLOCK_IDS], plane_bits)]
    return b"".join(parts), np.cumsum([len(p) for p in parts], dtype=np.int64).tolist()


def unpack_ids(packed: bytes, ends: list[int], n: int) -> np.ndarray:
    """The ids that :func:`pack_ids` has packed."""
    import zstandard

    if not n:
        return np.zeros(0, "<u4")
    open_ = zstandard.ZstdDecompressor()
    each = len(ends) // -(-n // BLOCK_IDS)
    planes = [open_.decompress(packed[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
    return np.concatenate([from_planes(planes[k:k + each], min(BLOCK_IDS, n - k // each * BLOCK_IDS))
                           for k in range(0, len(planes), each)])


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, plane_bits: int = 8,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encodes whole texts and writes them as a token store at ``path``, in ascending order of ``key``.

    Every document is followed by ``end_id``. A null text is empty, so it holds that
    id alone; a repeated or null key is kept as it is. An empty table makes an empty
    store. Other columns are ignored. Spark's committer makes the files visible when
    the job ends, so a lost executor or a repeated task leaves nothing behind.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(read_encoder(tokenizer_path))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done, number = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []
        waiting = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            packed, ends = pack_ids(ids, plane_bits)
            row = (shard, number, done, len(ids), [h[0] for h in held], [h[1] for h in held], ends, packed)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names)

        for block in blocks(batches):
            ids, starts = encoder.value.encode(block.data, block.offsets, end_id)
            for doc, first, last in zip(block.rows.column("key").to_pylist(), starts[:-1], starts[1:], strict=True):
                held.append((doc, int(last - first), ids[first:last]))
                waiting += int(last - first)
                if waiting >= CHUNK_IDS:
                    yield close()
                    done, number, waiting = done + waiting, number + 1, 0
                    held.clear()
        if held:
            yield close()

    names = [part.split()[0] for part in _CHUNK_SCHEMA.split(",")]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.list_(pa.int32()), pa.binary()]
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(chunks, _CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")

    written = spark.read.parquet(f"{path}/chunks")
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    (written.join(F.broadcast(shards), "shard")
     .select("shard", "chunk", (F.col("before") + F.col("first_id")).alias("start"), "n_ids",
             F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"),
             F.size("doc_ids").alias("n_docs"), F.element_at("plane_ends", -1).alias("n_bytes"))
     .write.parquet(f"{path}/index"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["planes"], row["plane_ends"], row["n_ids"])
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{path}/index").where("chunk = 0").select("shard", F.col("start").alias("before"))
    chunks = spark.read.parquet(f"{path}/chunks").join(F.broadcast(shards), "shard").select(  # a row per shard
        (F.col("before") + F.col("first_id")).alias("start"), "n_ids", "doc_ids", "doc_tokens", "plane_ends", "planes")
    return chunks.mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_store_digest(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token store of all documents and returns, read back from it, each one's place,
    length and checksum. ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    path = fresh_dir(spark, "token-store")
    write_token_store(spark.read.parquet(f"{source_dir}/documents.parquet"), path,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

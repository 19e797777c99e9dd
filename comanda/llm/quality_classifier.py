"""A text's quality from its bytes, by a small convolutional network in numpy.

Filters of a few bytes run over a whole text, cut into chunks that overlap by a filter's
width, so each place is seen once. A chunk is described by each filter's strongest answer,
a text by the strongest and the mean of its chunks' answers and by how much of a chunk a
short text fills, and these are weighed into one probability. Embedding, filters and weights are all learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.text_blocks import blocks
from comanda.operators.lookups import sized_for_broadcast
from comanda.sources.sinks import materialize

WIDTH, EMBEDDED, FILTERS = 6, 6, 32  # bytes a filter sees, numbers that stand for a byte, filters
CHUNK = 256                          # places per chunk
AT_ONCE = 128                        # chunks convolved together
PAD = 256                            # stands for the bytes after a text's end

TRAIN_ROWS = 2000    # labelled rows of each label that teach the network, at most
TRAIN_BYTES = 20_000  # longer texts teach nothing; all texts are scored whole
STEPS, BATCH, RATE = 600, 32, 0.01


@dataclass
class Chunks:
    """Where the chunks of some texts begin and their texts end, and each text's first chunk."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    def seen(self, part: slice) -> np.ndarray:
        """The bytes of some chunks, a row for each, padded after a text's end."""
        at = self.starts[part, None] + np.arange(CHUNK + WIDTH - 1)
        inside = at < self.stops[part, None]
        return np.where(inside, self.data[np.where(inside, at, 0)], PAD) if len(self.data) else np.full(at.shape, PAD)


def cut(data: np.ndarray, offsets: np.ndarray) -> Chunks:
    """The chunks of texts that lie one after another; an empty text is one chunk of padding."""
    count = -(-np.maximum(np.diff(offsets) - WIDTH + 1, 1) // CHUNK)
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    return Chunks(data, offsets[text] + (np.arange(first[-1]) - first[text]) * CHUNK, offsets[text + 1], first)


class ByteNetwork:
    """The learned numbers, and what they make of texts."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.parts = {
            "bytes": rng.normal(0, 0.5, (PAD + 1, EMBEDDED)), "filters": rng.normal(0, 0.25, (WIDTH * EMBEDDED, FILTERS)),
            "bias": np.zeros(FILTERS), "weights": rng.normal(0, 0.1, 2 * FILTERS + 1), "base": np.zeros(1),
        }
        self.parts = {name: part.astype(np.float32) for name, part in self.parts.items()}
        self.parts["bytes"][PAD] = 0

    def answers(self, chunks: Chunks, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest answer in each chunk and, if asked for, its place."""
        best = np.empty((len(chunks.starts), FILTERS), np.float32)
        where = np.empty(best.shape, np.int64) if places else None
        for first in range(0, len(best), AT_ONCE):
            part = self.parts["bytes"][chunks.seen(slice(first, first + AT_ONCE))]
            seen = np.lib.stride_tricks.sliding_window_view(part.reshape(len(part), -1), WIDTH * EMBEDDED, axis=1)
            seen = np.ascontiguousarray(seen[:, ::EMBEDDED]).reshape(-1, WIDTH * EMBEDDED)
            found = (self.parts["filters"].T @ seen.T).reshape(FILTERS, len(part), CHUNK)
            best[first:first + len(part)] = found.max(2).T
            if places:
                where[first:first + len(part)] = found.argmax(2).T
        return best, where

    def pooled(self, best: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A row for each text: the greatest and the mean of its chunks' answers, and the part of a chunk that it fills."""
        active = np.maximum(best + self.parts["bias"], 0)
        means = np.add.reduceat(active, first[:-1], axis=0) / np.diff(first)[:, None]
        filled = np.minimum(sizes / CHUNK, 1)[:, None]
        return np.hstack([np.maximum.reduceat(active, first[:-1], axis=0), means, filled])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for each of the texts."""
        chunks = cut(data, offsets)
        return self.probability(self.pooled(self.answers(chunks)[0], chunks.first, np.diff(offsets)))

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.parts["weights"] + self.parts["base"], -30, 30)))

    def slopes(self, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
        """How the loss over some texts changes with each learned number; ``share`` weighs the texts."""
        chunks = cut(data, offsets)
        first = chunks.first
        best, where = self.answers(chunks, places=True)
        pooled = self.pooled(best, first, np.diff(offsets))
        error = ((self.probability(pooled) - wanted) * share).astype(np.float32)
        text = np.repeat(np.arange(len(wanted)), np.diff(first))
        active = best + self.parts["bias"]
        top, mean = self.parts["weights"][:FILTERS], self.parts["weights"][FILTERS:2 * FILTERS]
        strongest = active >= pooled[text, :FILTERS]
        back = error[text, None] * (strongest * top + mean / np.diff(first)[text, None]) * (active > 0)
        rows = np.arange(len(best))[:, None, None]
        seen = chunks.seen(slice(None))[rows, where[:, :, None] + np.arange(WIDTH)]
        windows = self.parts["bytes"][seen].reshape(len(best), FILTERS, -1)
        to_bytes = (back[:, :, None] * self.parts["filters"].T).reshape(-1, EMBEDDED)
        flat = seen.reshape(-1)
        embedded = np.stack([np.bincount(flat, to_bytes[:, k], PAD + 1) for k in range(EMBEDDED)], axis=1)
        embedded[PAD] = 0
        return {"bytes": embedded, "filters": np.einsum("cf,cfw->wf", back, windows), "bias": back.sum(0),
                "weights": error @ pooled, "base": error.sum(keepdims=True)}


def constant(probability: float) -> ByteNetwork:
    """A network that gives every text the same score, for labels that tell nothing apart."""
    network = ByteNetwork()
    network.parts["weights"][:] = 0
    network.parts["base"][:] = np.log(max(probability, 1e-9) / max(1 - probability, 1e-9))
    return network


def fit(texts: list[bytes], good: np.ndarray, share: np.ndarray, seed: int = 0) -> ByteNetwork:
    """Learns from ``texts`` labelled ``good`` (0 or 1), each counting by its ``share``, with Adam steps."""
    network, rng = ByteNetwork(seed), np.random.default_rng(seed)
    moments = {name: [np.zeros_like(part), np.zeros_like(part)] for name, part in network.parts.items()}
    rounds = -(-STEPS * BATCH // len(texts))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(rounds)])
    for step in range(1, STEPS + 1):
        batch = order[(step - 1) * BATCH:step * BATCH]
        offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
        data = np.frombuffer(b"".join(texts[i] for i in batch), np.uint8)
        slopes = network.slopes(data, offsets, good[batch], share[batch] / share[batch].sum())
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for name, (mean, square) in moments.items():
            mean += 0.1 * (slopes[name] - mean)
            square += 0.01 * (slopes[name] ** 2 - square)
            change = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
            network.parts[name] -= (rate * change).astype(np.float32)
    return network


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Learns from at most ``rows`` texts of each ``label`` (0 and 1), chosen by their hash from all of ``docs``.

    Copies of a text count as one choice, empty texts and those over ``TRAIN_BYTES`` as none.
    Each label weighs as much as it has rows. Where only one label or none has texts, every
    text scores the share of label 1, or one half.
    """
    size = F.octet_length(text)
    facts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).where(size.between(1, TRAIN_BYTES))
    known = facts.join(labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label IN (0, 1)").distinct(), "key")
    known = materialize(known, "labelled-texts")
    counts = dict(known.groupBy("label").count().collect())
    if len(counts) < 2:
        return constant(float(next(iter(counts), 0.5)))
    chosen = known.groupBy("label", "hash").agg(F.min("key").alias("key"))
    chosen = [chosen.where(F.col("label") == value).orderBy("hash", "key").limit(rows) for value in (0, 1)]
    chosen = sized_for_broadcast(materialize(chosen[0].unionByName(chosen[1]), "teaching-rows"))
    taught = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(size.between(1, TRAIN_BYTES)).join(chosen, "key")
    taught = taught.where(F.xxhash64("text") == F.col("hash")).groupBy("label", "hash").agg(F.max("text").alias("text"))
    found = sorted(taught.collect(), key=lambda row: (row["hash"], row["label"]))
    good = np.array([row["label"] for row in found], float)
    used = np.bincount(good.astype(int), minlength=2)
    share = np.array([counts[row["label"]] / used[row["label"]] for row in found])
    return fit([row["text"].encode() for row in found], good, share)


def with_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good; a null text scores as an empty one.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop("score")
    columns = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            scores = shared.value.scores(block.data, block.offsets).astype(float)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(scores)], [*columns, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality, by a network that never saw the labels of a fifth of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    network = train(docs.where(~held_out), spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = with_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

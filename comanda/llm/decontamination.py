"""Finding benchmark passages in training documents with a full-text index of each shard.

Each shard of documents gets an FM-index over its words: the Burrows-Wheeler transform of
the word sequence in a wavelet matrix. All benchmark phrases are searched at once, from
their last word back to the first, by rank queries; suffix positions, of which only every
eighth is stored, tell where they occur. Overlapping occurrences merge into removal spans.

A phrase can only lie within a run of words that the benchmark uses, so the index keeps
those runs and a separator between them; the rest of a shard can't match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.text_blocks import LOWER, blocks, byte_class, split_words, take_runs

WINDOW = 13              # words of a phrase; a shorter benchmark item is one phrase
PHRASE_WORDS = 20_000_000  # words of phrases searched in one pass; a larger benchmark takes more passes
SAMPLED = 8
SEPARATOR = 1              # stands for words that no phrase has; 0 ends the sequence

_WORD = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])  # after lower-casing A-Z


class Phrases:
    """The distinct phrases of some benchmark items as rows of word numbers, and the items of each."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words]
            for k in range(max(1, len(numbers) - window + 1)) if numbers else ():
                owners.setdefault(tuple(numbers[k:k + window]), set()).add(item)
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.words = np.zeros((len(owners), window), np.int64)  # right-aligned, for searching backwards
        for row, phrase in zip(self.words, owners, strict=True):
            row[window - len(phrase):] = phrase
        self.items = list(owners.values())


class FMIndex:
    """An index of a sequence of numbers up to ``top`` that ends in its only 0."""

    def __init__(self, sequence: np.ndarray, top: int):
        suffixes = suffix_order(sequence)
        self.length = len(sequence)
        self.transform = sequence[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=top + 1))])
        self.levels = []
        left = self.transform
        for level in range(int(top).bit_length() - 1, -1, -1):
            bit = (left >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((level, ones, len(left) - int(ones[-1])))
            left = np.concatenate([left[bit == 0], left[bit == 1]])
        self.known = suffixes % SAMPLED == 0
        self.slot = np.cumsum(self.known) - 1
        self.places = suffixes[self.known]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        starts = np.zeros_like(ends)
        for level, ones, zeros in self.levels:
            high = (symbols >> level) & 1 == 1
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of right-aligned phrases: the phrase and the place of each."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero(sizes[which] >= step)
            symbol = phrases[which[live], -step]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
            found = high > low
            which, low, high = which[found], low[found], high[found]
        rows = take_runs(np.arange(self.length), low, high - low)
        return np.repeat(which, high - low), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes at ``rows`` of the order begin, by stepping back to a stored position."""
        rows, places = rows.copy(), np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            at = rows[open_]
            done = self.known[at]
            places[open_[done]] = self.places[self.slot[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbol = self.transform[at]
            rows[open_] = self.before[symbol] + self.rank(symbol, at)
            steps += 1
        return places


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the number of leading symbols compared until all suffixes differ."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        second = np.zeros_like(rank)
        second[:-step] = rank[step:] + 1
        pairs = rank * (len(rank) + 1) + second
        order = np.argsort(pairs, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        rank[order] = new
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return order
        step *= 2


def find_phrases(data: np.ndarray, offsets: np.ndarray, phrases: Phrases):
    """The words of a block of texts, which of them a phrase covers, and (text, phrase) per occurrence."""
    words = split_words(LOWER[data], offsets, _WORD)
    numbers = np.array([phrases.vocabulary.get(w, SEPARATOR) for w in words.distinct] or [0], np.int64)[words.ids]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    covered = np.zeros(len(numbers) + 1, np.int64)
    # Runs of benchmark words within a text that are long enough for the shortest phrase.
    new_run = np.ones(len(numbers), bool)
    new_run[1:] = ((numbers[1:] > SEPARATOR) != (numbers[:-1] > SEPARATOR)) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new_run)
    sizes = np.diff(np.append(starts, len(numbers)))
    fit = (numbers[starts] > SEPARATOR) & (sizes >= phrases.sizes.min(initial=WINDOW))
    starts, sizes = starts[fit], sizes[fit]
    pairs = np.zeros((0, 2), np.int64)
    if len(starts) and len(phrases.sizes):
        places = take_runs(np.arange(len(numbers) + 1), starts, sizes + 1)  # each run and a place for its separator
        sequence = numbers[np.minimum(places, len(numbers) - 1)]
        sequence[np.cumsum(sizes + 1) - 1] = SEPARATOR
        sequence = np.append(sequence, 0)
        which, at = FMIndex(sequence, len(phrases.vocabulary) + 1).search(phrases.words, phrases.sizes)
        np.add.at(covered, places[at], 1)
        np.add.at(covered, places[at] + phrases.sizes[which], -1)
        pairs = np.unique(np.stack([text[places[at]], which], axis=1), axis=0)
    return words, np.cumsum(covered)[:-1] > 0, pairs


def phrase_passes(benchmark: DataFrame, item: str, text: str, window: int, limit: int) -> Iterator[Phrases]:
    """The benchmark's phrases in lots of bounded size, read one item after another."""
    held, size = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    for row in rows.toLocalIterator():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        words = split_words(LOWER[data], np.array([0, len(data)]), _WORD)
        held.append((row["item"] or "", [words.distinct[k] for k in words.ids]))
        size += len(words.ids) * window
        if size > limit:
            yield Phrases(held, window)
            held, size = [], 0
    yield Phrases(held, window)


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                    item_text: str = "text", window: int = WINDOW, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with what the benchmark's phrases cover in each text.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence), ``spans`` (their merged
    byte ranges, end excluded) and ``items`` (the benchmark items that occur, sorted as
    text). Words are letters, digits and non-ASCII characters, A-Z lower-cased. A null
    or empty text, or an empty benchmark, gives no hits; repeated rows get the same
    result each. Columns of ``docs`` with those four names are replaced.
    """
    added = ["n_words", "n_hit", "spans", "items"]
    docs = docs.drop(*added)
    columns = docs.columns
    found = docs.selectExpr("*", "0L AS n_words", "0L AS n_hit", f"CAST(array() AS {_SPANS}) AS spans",
                            "CAST(array() AS array<string>) AS items")
    for phrases in phrase_passes(benchmark, item, item_text, window, phrase_words):
        found = _search(found, docs.sparkSession.sparkContext.broadcast(phrases), text)
    return found.select(*columns, *added)


_SPANS = "array<struct<start: bigint, end: bigint>>"


def _search(docs: DataFrame, phrases, text: str) -> DataFrame:
    """One pass: adds the occurrences of ``phrases`` to those that earlier passes found."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words, covered, pairs = find_phrases(block.data, block.offsets, phrases.value)
            begin = block.offsets[:-1]
            earlier = [(begin[k] + s["start"], begin[k] + s["end"])
                       for k, spans in enumerate(block.rows.column("spans").to_pylist()) for s in spans]
            for first, last in earlier:
                covered[np.searchsorted(words.starts, first):np.searchsorted(words.starts, last)] = True
            items = [set(x) for x in block.rows.column("items").to_pylist()]
            for k, phrase in pairs.tolist():
                items[k] |= phrases.value.items[phrase]
            # Runs of covered words within a text become its spans.
            doc = np.repeat(np.arange(len(block)), np.diff(words.first))
            edge = np.ones(len(doc) + 1, bool)
            edge[1:-1] = (covered[1:] != covered[:-1]) | (doc[1:] != doc[:-1])
            runs = np.flatnonzero(edge)
            first, last = runs[:-1][covered[runs[:-1]]], runs[1:][covered[runs[:-1]]] - 1
            starts, ends = words.starts[first] - begin[doc[first]], words.ends[last] - begin[doc[first]]
            places = np.searchsorted(doc[first], np.arange(len(block) + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
            hits = np.concatenate([[0], np.cumsum(covered)])
            new = {"n_words": pa.array(np.diff(words.first)), "n_hit": pa.array(np.diff(hits[words.first])),
                   "spans": pa.ListArray.from_arrays(pa.array(places), spans),
                   "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else block.rows.column(c) for c in names], names)

    names = docs.columns
    return docs.mapInArrow(searched, docs.schema)


def is_contaminated() -> Column:
    """Whether a text with the columns of :func:`benchmark_spans` counts as contaminated: at least a
    twentieth of its words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the benchmark words and items it holds, and whether it is contaminated."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_spans(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))

"""Language identification by unigram models over the pieces of a public vocabulary.

A model gives every piece of the vocabulary a probability per language. A word can be cut
into pieces in many ways; its probability is the sum over all of them, found by a forward
pass over the word's bytes. A text's score is the product over its words, so each distinct
word is scored once however often it occurs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.pretokens import tokenizer_file
from comanda.llm.text_blocks import LOWER, blocks, byte_class, split_words
from comanda.sources.sinks import materialize

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 3_000  # labelled documents per language that a model is fitted on, about
PIECE_BYTES = 8           # longest piece used; the vocabulary's longer ones are rare
PART_BYTES = 32           # a longer run of letters is scored in parts of this size
KNOWN_WORDS = 300_000     # words whose scores a worker remembers; beyond it starts afresh

_LETTERS = byte_class([(0x61, 0x7A), (0x80, 0xFF)])


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 text and rank per line) that have at most ``PIECE_BYTES`` bytes."""
    with open(path, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    return [p for p in pieces if len(p) <= PIECE_BYTES]


class PieceModel:
    """Piece probabilities per language, and the sums over all ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes], languages: list[str], probabilities: np.ndarray | None = None):
        self.languages = languages
        self.size = len(pieces)
        if probabilities is None:
            probabilities = np.full((self.size, len(languages)), 1 / self.size)
        self.table = np.vstack([probabilities, np.zeros(len(languages))])  # the last row is "no such piece"
        self._lookup = []
        for length in range(1, PIECE_BYTES + 1):
            found = sorted((int.from_bytes(p), k) for k, p in enumerate(pieces) if len(p) == length)
            keys, ids = zip(*found, strict=True) if found else ((), ())
            self._lookup.append((np.array(keys, np.uint64), np.array(ids, np.int64)))
        self._known: dict[bytes, bytes] = {}

    def _lattice(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Each word's first byte and length, and for each length the piece that begins at each byte."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words) + bytes(PIECE_BYTES), np.uint8).astype(np.uint64)
        total = int(size.sum())
        code = np.zeros(total, np.uint64)
        each = []
        for length, (keys, ids) in enumerate(self._lookup, 1):
            code = (code << np.uint64(8)) | data[length - 1:length - 1 + total]
            if not len(keys):
                each.append(np.full(total, self.size))
                continue
            at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            each.append(np.where(keys[at] == code, ids[at], self.size))
        return np.cumsum(size) - size, size, each

    def _forward(self, first, size, each, table) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every word's every prefix; words must come longest first."""
        node = first + np.arange(len(first))  # a word of n bytes has n + 1 places
        alpha = np.zeros((int(size.sum()) + len(size), table.shape[1]))
        alpha[node] = 1
        for k in range(1, int(size.max(initial=0)) + 1):
            live = int(np.searchsorted(-size, -k, side="right"))
            for length in range(1, min(PIECE_BYTES, k) + 1):
                piece = each[length - 1][first[:live] + k - length]
                alpha[node[:live] + k] += alpha[node[:live] + k - length] * table[piece]
        return alpha, node

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language, over all ways to cut it."""
        known = self._known
        new = [w for w in words if w not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        fresh = dict(zip(new, (row.tobytes() for row in self._score(new)), strict=True))
        out = b"".join(known[w] if w in known else fresh[w] for w in words)
        if len(known) + len(fresh) <= KNOWN_WORDS:
            known.update(fresh)
        return np.frombuffer(out, np.float64).reshape(len(words), len(self.languages))

    def _score(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)))
        parts, owner = split_long(words)
        order = np.argsort([-len(p) for p in parts], kind="stable")
        for begin in range(0, len(order), 50_000):
            some = order[begin:begin + 50_000]
            first, size, each = self._lattice([parts[k] for k in some])
            alpha, node = self._forward(first, size, each, self.table)
            np.add.at(out, owner[some], np.log(alpha[node + size]))
        return out

    def expected_counts(self, words: list[bytes], times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used in ``words``, averaged over all ways to cut them by their probability."""
        table = self.table[:, [language]]
        parts, owner = split_long(words)
        order = np.argsort([-len(p) for p in parts], kind="stable")
        counts = np.zeros(self.size + 1)
        for begin in range(0, len(order), 50_000):
            some = order[begin:begin + 50_000]
            first, size, each = self._lattice([parts[k] for k in some])
            alpha, node = self._forward(first, size, each, table)
            beta = np.zeros_like(alpha)
            beta[node + size] = (times[owner[some]] / alpha[node + size][:, 0])[:, None]
            for k in range(int(size.max(initial=0)), 0, -1):  # from each word's end back to its start
                live = int(np.searchsorted(-size, -k, side="right"))
                for length in range(1, min(PIECE_BYTES, k) + 1):
                    piece = each[length - 1][first[:live] + k - length]
                    onward = beta[node[:live] + k] * table[piece]
                    beta[node[:live] + k - length] += onward
                    counts += np.bincount(piece, (alpha[node[:live] + k - length] * onward)[:, 0], self.size + 1)
        return counts[:-1]


def split_long(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words in parts of at most ``PART_BYTES``, and the word that each part belongs to."""
    parts = [w[k:k + PART_BYTES] for w in words for k in range(0, len(w), PART_BYTES)]
    return parts, np.repeat(np.arange(len(words)), [-(-len(w) // PART_BYTES) for w in words])


def _spaced_words(block) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    words = split_words(LOWER[block.data], block.offsets, _LETTERS)
    return [b" " + w for w in words.distinct], words.ids, words.first


def train(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang",
          documents: int = SAMPLE_DOCUMENTS, rounds: int = 3) -> PieceModel:
    """Fits a model on about ``documents`` documents per language, by expectation maximisation.

    Rows with a null text or language teach nothing. The documents are picked by a
    hash of their text and used whole. Without any labelled text the model knows no
    language and calls every text ``und``.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return PieceModel(pieces, [])
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(1e6 * min(1, documents / sizes[k])))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, ids, first = _spaced_words(block)
            which = np.array([languages.index(x) for x in block.rows.column("lang").to_pylist()])
            pairs, times = np.unique(np.repeat(which, np.diff(first)) * len(words) + ids, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs // max(len(words), 1)), pa.array([words[k] for k in pairs % max(len(words), 1)], pa.binary()),
                 pa.array(times)], ["language", "word", "times"])

    words = picked.mapInArrow(counted, "language long, word binary, times long")
    words = materialize(words.groupBy("language", "word").agg(F.sum("times").alias("times")), "language-words")
    model = PieceModel(pieces, languages)
    for _ in range(rounds):
        model = _improved(words, pieces, model)
    return model


def _improved(words: DataFrame, pieces: list[bytes], model: PieceModel) -> PieceModel:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((model_size, languages))
        for batch in batches:
            which, times = batch.column("language").to_numpy(), batch.column("times").to_numpy()
            texts = np.array(batch.column("word").to_pylist(), object)
            for k in np.unique(which):
                sums[:, k] += shared.value.expected_counts(list(texts[which == k]), times[which == k], k)
        piece, language = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(language), pa.array(sums[piece, language])], ["piece", "language", "n"])

    model_size, languages = model.size, len(model.languages)
    counts = words.mapInArrow(expected, "piece long, language long, n double")
    found = counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()  # pieces times languages at most
    sums = np.full((model_size, languages), 0.05)
    sums[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
    return PieceModel(pieces, model.languages, sums / sums.sum(axis=0))


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those known.

    A text that is null or has no letter gets ``und`` and a score of 0. Columns of
    ``docs`` with those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        known = len(names) > 1
        for block in blocks(batches, text):
            words, ids, first = _spaced_words(block)
            total = np.zeros((len(block), max(len(names) - 1, 1)))
            for k, each in enumerate(shared.value.word_scores(words).T):  # a language at a time takes less memory
                sums = np.concatenate([[0], np.cumsum(each[ids])])
                total[:, k] = sums[first[1:]] - sums[first[:-1]]
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            lettered = block.rows.column(flag).to_numpy(zero_copy_only=False) & known
            best[~lettered], score[~lettered] = len(names) - 1, 0
            kept = [block.rows.column(k) for k in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names[best], pa.string()), pa.array(score)], [*columns, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    flag = "_".join(["lettered", *columns])  # longer than any column's name, so none is overwritten
    schema = docs.schema.add("lang_pred", "string").add("score", "double")
    return docs.withColumn(flag, has_letter(text)).mapInArrow(predicted, schema)


def document_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document, by a model that never saw a third of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    model = train(docs.where(~held_out), pieces)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")

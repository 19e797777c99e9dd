"""Whole texts as byte arrays, for work inside tasks that numpy and Arrow do in bulk.

Spark hands tasks Arrow batches of rows. The helpers here cut them into blocks of
bounded size, view the texts of a block as one run of UTF-8 bytes with offsets, and
split it into words without a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 1024 * 1024  # text held at once by a task; one longer text is a block of its own

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32  # only A-Z; every other byte stays


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table telling for each byte value whether it lies in one of the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


@dataclass
class Block:
    """Rows of one block: the batch, its texts' bytes one after another, and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts ``batches`` into blocks of at most ``max_bytes`` of text (or one row); a null text is empty.

    Small batches are joined first, so a table of short texts makes few blocks.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        first = 0
        while first < batch.num_rows:
            room = np.cumsum(lengths[first:], dtype=np.int64) <= max_bytes - size
            taken = int(room.sum()) or (0 if held else 1)
            if taken:
                held.append(batch.slice(first, taken))
                size += int(lengths[first:first + taken].sum())
                first += taken
            if first < batch.num_rows:
                yield _block(held, text)
                held, size = [], 0
                give_back_memory()
    if held:
        yield _block(held, text)
    give_back_memory()


def give_back_memory() -> None:
    """Hands freed memory back to the system, since a worker's process outlives its tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _block(held: list[pa.RecordBatch], text: str) -> Block:
    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    texts = pc.fill_null(rows.column(text).cast(pa.large_binary()), b"")
    return Block(rows, *text_bytes(texts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or large binary array without nulls, and its offsets from 0."""
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]] if content and content.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array over bytes that lie one after another; ``offsets`` has one entry more than values."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


@dataclass
class Words:
    """The words of a block: each word's first and end byte, its number in ``distinct``, and words before each text."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    distinct: list[bytes]
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Splits texts into the longest runs of bytes that ``in_word`` allows; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    coded = binary_array(data[inside[1:-1]], places).dictionary_encode()
    return Words(starts, ends, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(),
                 np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> np.ndarray:
    """A 64-bit number for the ``size`` words from each word on; the last ones of a text run into the next text."""
    import xxhash

    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64, len(words.distinct))
    each = np.concatenate([known[words.ids], np.zeros(size, np.uint64)])
    total = np.zeros(len(words.ids), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[k:k + len(total)]
    return mixed(total)


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit changes about half of the output bits."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))

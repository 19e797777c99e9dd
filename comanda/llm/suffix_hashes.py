"""Suffixes of byte texts, compared by polynomial hashes of their prefixes.

Hashes of all prefixes of a text give the hash of any stretch of it in one step. The
longest common beginning of two suffixes is then found by binary search, and suffixes are
merge-sorted with such comparisons, a whole level of merges at a time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from comanda.llm.text_blocks import mixed

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so each has an inverse
LOW_BITS = 12


@lru_cache(maxsize=16)
def _powers(base: int, log_size: int) -> np.ndarray:
    steps = np.full(1 << log_size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Powers:
    """All powers of ``base`` below ``size``, as products from two short tables: one as long as the text would fill a worker's memory."""

    def __init__(self, base: int, size: int):
        self.low = _powers(base, LOW_BITS)
        self.high = _powers(pow(base, 1 << LOW_BITS, 1 << 64), max(8, (size >> LOW_BITS).bit_length()))

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.low[places & (len(self.low) - 1)] * self.high[places >> LOW_BITS]

    def first(self, count: int) -> np.ndarray:
        return np.multiply.outer(self.high[:(count >> LOW_BITS) + 1], self.low).ravel()[:count]


class PrefixHashes:
    """Hashes of the stretches of ``data``, computed modulo 2^64."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.data = np.append(data, np.uint8(0))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        terms = Powers(base, len(data)).first(len(data))
        terms *= values[data]
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = Powers(pow(base, -1, 1 << 64), len(data))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of the stretch at each start; equal stretches have equal hashes."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverse.at(starts)

    def of_all(self, length: int) -> np.ndarray:
        """The hash of every stretch of one length."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse.first(len(self.sums) - length)

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        before_a, before_b, scale_a, scale_b = self.sums[a], self.sums[b], self.inverse.at(a), self.inverse.at(b)
        for _ in range(int(limit.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = (self.sums[a + middle] - before_a) * scale_a == (self.sums[b + middle] - before_b) * scale_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def sort_suffixes(text: PrefixHashes, starts: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The order of suffixes (each up to its end) by class and, within a class, by content.

    A merge sort from short runs to long ones. All elements of a level look up their
    place in the neighbouring run at once, by binary search.
    """
    order = np.argsort(classes, kind="stable")
    if not len(order):
        return order
    heads = np.flatnonzero(np.append(True, np.diff(classes[order]) != 0))
    sizes = np.diff(np.append(heads, len(order)))
    head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    run = 1
    while run < sizes.max():
        slot = np.flatnonzero(size > run)
        inside = slot - head[slot]
        other = ((inside // run) ^ 1) * run
        met = other < size[slot]  # a last run without a neighbour stays
        slot, inside, other = slot[met], inside[met], other[met]
        low, high = other.copy(), np.minimum(other + run, size[slot])
        after = other < inside  # equal suffixes keep their order
        mine = order[slot]
        open_ = np.arange(len(slot))
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            a, b = mine[open_], order[head[slot[open_]] + middle]
            limit = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
            same = text.common(starts[a], starts[b], limit)
            at_end = same == limit
            less = np.where(at_end, ends[b] - starts[b] < ends[a] - starts[a],
                            text.data[starts[b] + same] < text.data[starts[a] + same])
            less |= at_end & (ends[b] - starts[b] == ends[a] - starts[a]) & after[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        new = order.copy()
        new[head[slot] + np.minimum(inside // run * run, other) + inside % run + low - other] = mine
        order = new
        run *= 2
    return order


def nearest(text: PrefixHashes, starts: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the longest beginning it shares with another of its class, and that other one."""
    order = sort_suffixes(text, starts, ends, classes)
    shared, partner = np.zeros(len(order), np.int64), np.arange(len(order))
    a, b = order[:-1], order[1:]
    limit = np.where(classes[a] == classes[b], np.minimum(ends[a] - starts[a], ends[b] - starts[b]), 0)
    same = text.common(starts[a], starts[b], limit)
    shared[b], partner[b] = same, a
    better = same > shared[a]
    shared[a[better]], partner[a[better]] = same[better], b[better]
    return shared, partner

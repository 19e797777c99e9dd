"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join treats small and large sets differently, as Deng, Tao and Li do in "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018). A small set has few subsets that are
large enough to be shared with a similar set, so all of them are enumerated and sets that
meet in one are linked. For large sets, inverted lists are scanned: the lists of a set's
shingles tell its overlap with every other set at once. The boundary is where enumerating
subsets begins to cost more than scanning.

Most large sets are similar to none. Two similar sets must share some of the first fifth of
their shingles in any fixed order, so sets whose first shingles hardly occur elsewhere drop
out early. What is left falls into families that are joined apart, each within bounded
memory. Only links that connect new documents are followed, never all pairs of a family.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.text_blocks import LOWER, Block, blocks, byte_class, give_back_memory, shingle_hashes, split_words
from comanda.operators.components import connected_components
from comanda.operators.lookups import sized_for_broadcast
from comanda.sources.sinks import materialize

SHINGLE = 5
SIMILARITY = 80               # per cent
SAMPLE_DOCUMENTS = 5_000      # documents that tell which shingles are frequent; it changes the cost, not the result
SAMPLE_SHARE = 0.2            # of all documents, where that is more: lists of shingles taken for rare then stay short
FREQUENT_SHINGLES = 1_000_000  # of them at most
SHORT_LIST = 64               # sets that hold a shingle, up to which all their pairs are counted
GROUP_SHINGLES = 300_000      # shingles of a family joined in one task; a larger family is joined in parts
SLICE_SHINGLES = 1_000_000    # shingles in a slice of a family that may only hang together by chance
LEADERS = 16                  # members of a large family that all its parts are compared with, about
MAX_SMALL = 12

_WORD = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
_FREQUENT = np.uint64(1 << 63)


def shared_at_least(size: int) -> int:
    """How many shingles a set of ``size`` must share with any similar set."""
    return -(-size * SIMILARITY // 100)


def subsets_of(size: int) -> int:
    """How many subsets of a set of ``size`` could be what it shares with a similar set."""
    return sum(comb(size, k) for k in range(shared_at_least(size), size + 1))


def small_limit(list_length: float) -> int:
    """The largest size whose subsets are no more than the entries that scanning its inverted lists reads."""
    return max((n for n in range(1, MAX_SMALL + 1) if subsets_of(n) <= n * (1 + list_length)), default=1)


def shingle_sets(block: Block, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit numbers, those in ``frequent`` last."""
    import xxhash

    words = split_words(LOWER[block.data], block.offsets, _WORD)
    total = shingle_hashes(words, SHINGLE) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, total), len(frequent) - 1)
        total[frequent[at] == total] |= _FREQUENT
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first >= SHINGLE:
            yield np.unique(total[first:last - SHINGLE + 1])
        elif last > first:  # fewer words: all of them are the one shingle, told apart by their number
            short = b"".join(words.distinct[k] + b" " for k in words.ids[first:last])
            yield np.array([xxhash.xxh3_64_intdigest(short, seed=last - first) >> 1], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def frequent_shingles(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Shingles that several sampled documents hold, sorted; about ``documents`` or a share of all are sampled."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = list(shingle_sets(block, np.zeros(0, np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).astype(np.int64))], ["shingle"])

    share = int(1e6 * min(1, max(SAMPLE_SHARE, documents / max(docs.count(), 1))))
    picked = docs.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share).select("text")
    found = picked.mapInArrow(held, "shingle long").groupBy("shingle").count().where("count >= 4")
    found = found.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().astype(np.uint64))


def link_sets(keys: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The similar sets among ``sets``, each key with the first key of its connected group.

    Goes from set to similar set, scanning the inverted lists of one set's shingles to
    count its overlap with all sets not reached so far. Reached sets are taken out of the
    lists whenever they are half of the rest. A list that then holds a single set stays:
    reached sets that still wait for their scan may share its shingle.
    """
    size = np.array([len(s) for s in sets], np.int64)
    group = np.full(len(sets), -1)
    live = np.arange(len(sets))
    reached_since = 0
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(live, size)[order]
    holders = np.unique(flat, return_counts=True)[1]
    shared = np.repeat(holders > 1, holders)
    flat, owner = flat[shared], owner[shared]

    def inverted():
        values, starts = np.unique(flat, return_index=True)
        return values, starts, np.append(starts[1:], len(flat)), np.searchsorted(live, owner)

    lists = inverted()
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        reached_since += 1
        while queue:
            one = queue.pop()
            values, starts, ends, owners = lists
            if not len(values):
                continue
            at = np.minimum(np.searchsorted(values, sets[one]), len(values) - 1)
            at = at[values[at] == sets[one]]
            if not len(at):
                continue
            overlap = np.bincount(np.concatenate([owners[a:b] for a, b in zip(starts[at], ends[at], strict=True)]),
                                  minlength=len(live))
            similar = live[100 * overlap >= SIMILARITY * (size[one] + size[live] - overlap)]
            similar = similar[group[similar] < 0]
            group[similar] = seed
            queue.extend(similar.tolist())
            reached_since += len(similar)
            if 2 * reached_since > len(live) > 64:
                left = group[owner] < 0
                live, flat, owner = np.flatnonzero(group < 0), flat[left], owner[left]
                lists, reached_since = inverted(), 0
    return keys, keys[group]


def _small_links(sets: DataFrame, limit: int) -> DataFrame:
    """Links between sets of at most ``limit`` shingles, by the subsets they have in common.

    Sets that hold the same subset of k shingles are similar if their sizes add up to no
    more than (1 + 1 / similarity) * k, so each subset links its smallest set with the others.
    """

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, len(s), k, np.array(part, np.int64).tobytes())
                    for key, s in zip(batch.column("key").to_pylist(), batch.column("first").to_pylist(), strict=True)
                    for k in range(shared_at_least(len(s)), len(s) + 1) for part in combinations(s, k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)],
                ["key", "size", "k", "subset"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    parts = sets.where(f"size <= {limit} AND size > 0").select("key", "first").mapInArrow(
        subsets, "key long, size long, k long, subset binary")
    parts = materialize(parts, "subsets")
    least = parts.groupBy("subset").agg(F.min(F.struct("size", "key")).alias("least"), F.count("*").alias("n")).where("n > 1")
    return parts.join(least, "subset").where(
        f"key <> least.key AND {SIMILARITY} * (size + least.size - k) <= 100 * k").select(
        F.col("key").alias("a"), F.col("least.key").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with, directly or not.

    Words are what lies between white space, A-Z lower-cased. A text of fewer than five
    words is one shingle; a null text or one without words has none and is linked with
    nothing. ``key`` must be a whole number, unique and not null. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for block in blocks(batches):
            sizes, digests, first = [], [], []
            for one in shingle_sets(block, frequent.value):
                n = len(one)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(one.tobytes()))
                first.append(one[:n if n <= MAX_SMALL else n - shared_at_least(n) + needed(n)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, first)]), pa.int32()),
                                          pa.array(np.concatenate(first)))], ["key", "size", "digest", "first"])

    sets = materialize(docs.mapInArrow(summed_up, "key long, size long, digest binary, first array<bigint>"), "sets")
    equal = sets.where("size > 0").groupBy("digest").agg(F.min("key").alias("alike"), F.count("*").alias("n"))
    equal = materialize(equal.where("n > 1").drop("n"), "equal-sets")
    copies = sets.join(equal, "digest").where("key <> alike").select("key", "alike")
    copies = materialize(copies, "copies")
    different = sets.where("size > 0").join(copies, "key", "left_anti")

    families, list_length = _families(different)
    limit = small_limit(list_length)
    links = _small_links(different, limit).union(_large_links(docs, families, limit, frequent))
    found = connected_components(links.union(copies.select("key", "alike")))
    return sets.join(found, sets["key"] == found["node"], "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def needed(size: int) -> int:
    """How many of its first shingles a set must find elsewhere to be worth a look."""
    return 1 + size // 20


def _families(sets: DataFrame) -> tuple[DataFrame, float]:
    """Sets that may be similar to another: ``key``, ``size``, ``family``; and the mean length of their inverted lists.

    With ``needed(n)`` shingles more than the rule of the first fifth asks for, two
    similar sets share at least the smaller of their needed numbers, so a set that finds
    fewer elsewhere is out. Frequent shingles occur elsewhere for certain.
    """
    each = sets.select("key", "size", F.explode("first").alias("shingle"))
    rare = each.where("shingle >= 0")
    again = rare.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    repeated = rare.join(again, "shingle").select("shingle", "key", "size").union(
        each.where("shingle < 0").select("shingle", "key", "size"))
    repeated = materialize(repeated, "repeated-shingles")
    enough = repeated.groupBy("key", "size").agg(F.count("*").alias("n")).where(
        "n >= 1 + floor(floor(size * 0.8) / 20)").select("key", "size")
    enough = materialize(enough, "candidates")
    links = repeated.join(enough.select("key"), "key", "left_semi")
    lists = materialize(links.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "lists")
    length = lists.agg(F.avg("n")).first()[0] or 0.0
    held = links.join(lists, "shingle").select("shingle", "key", "size", (F.col("n") > SHORT_LIST).alias("long"))
    family = connected_components(_possible_links(materialize(held, "held-shingles")))
    return enough.join(family, enough["key"] == family["node"]).select("key", "size", F.col("component").alias("family")), length


def _possible_links(held: DataFrame) -> DataFrame:
    """Links that connect all sets that may be similar; ``held`` has each ``shingle`` of a set and whether its list is ``long``.

    Texts share single shingles by chance, the more so the more texts there are. So the pairs
    in short lists are counted, and only those count that share the needed number, less what
    they could share in long lists. Similar sets that meet in long lists alone each hold the
    needed number there. Such sets are linked with the first of them in each long list.
    """
    in_long = held.where("long").groupBy("key", "size").agg(F.count("*").alias("in_long"))
    in_long = materialize(in_long, "in-long-lists")
    short = held.where("NOT long").join(sized_for_broadcast(in_long.drop("size")), "key", "left").select(
        "shingle", F.struct("key", "size", F.coalesce("in_long", F.lit(0)).alias("in_long")).alias("one"))
    pairs = short.withColumnRenamed("one", "a").join(short.withColumnRenamed("one", "b"), "shingle").where(
        f"a.key < b.key AND 100 * least(a.size, b.size) >= {SIMILARITY} * greatest(a.size, b.size)")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(
        "n + least(a.in_long, b.in_long) >= 1 + floor(least(a.size, b.size) / 20)")
    rich = in_long.where("in_long >= 1 + floor(floor(size * 0.8) / 20)").select("key")
    long = held.where("long").join(sized_for_broadcast(rich), "key").select("shingle", "key")
    least = long.groupBy("shingle").agg(F.min("key").alias("least"))
    return pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).union(
        long.join(least, "shingle").select("key", "least"))


def _linked(table: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    keys, group = link_sets(table["key"].to_numpy(), sets)
    give_back_memory()
    return pa.table({"a": keys[keys != group], "b": group[keys != group]})


def _split_families(docs: DataFrame, members: DataFrame, frequent) -> DataFrame:
    """``members`` with each family that is too large for one task split into those that can hold similar sets.

    Long texts share single shingles by chance, which strings them into one family. So its
    shingles are dealt by their value into slices. Two sets that are similar as a whole are
    similar in at least one slice, or their overlap would fall short in total. Each slice is joined
    in a task of its own, every shingle being sent once, and what any slice links stays together.
    """
    sizes = members.groupBy("family").agg(F.sum("size").alias("total")).where(f"total > {GROUP_SHINGLES}")
    sizes = materialize(sizes.select("family", F.greatest(
        F.lit(2), F.ceil(F.col("total") / SLICE_SHINGLES)).alias("slices")), "large-families")
    if sizes.isEmpty():
        return members
    sizes = sized_for_broadcast(sizes)
    large = materialize(members.join(sizes, "family").select("key", "family", "slices"), "large-family-members")

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, families, counts = (block.rows.column(c).to_pylist() for c in ("key", "family", "slices"))
            rows = []
            for key, family, count, one in zip(keys, families, counts, shingle_sets(block, frequent.value), strict=True):
                place = (one & ~_FREQUENT) % np.uint64(count)
                order = np.argsort(place, kind="stable")
                held, starts = np.unique(place[order], return_index=True)
                rows += [(key, family, number, part.tobytes()) for number, part in
                         zip(held.tolist(), np.split(one[order], starts[1:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                ["key", "family", "slice", "shingles"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    slices = docs.join(sized_for_broadcast(large), "key").mapInArrow(
        sliced, "key long, family long, slice long, shingles binary")
    links = materialize(slices.groupBy("family", "slice").applyInArrow(_linked, "a long, b long"), "slice-links")
    found = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("family"))
    others = members.join(sizes, "family", "left_anti").select("key", "size", "family")
    split = members.drop("family").join(found, "key").select("key", "size", "family")
    return materialize(others.union(split), "split-families")


def _links_in_tasks(docs: DataFrame, placed: DataFrame, frequent) -> DataFrame:
    """Links between documents that meet in a task; ``placed`` has each ``key`` with its ``tasks``."""
    texts = docs.join(sized_for_broadcast(materialize(placed.select("key", "tasks"), "placed")), "key")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(block, frequent.value)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), block.rows.column("tasks"), sets], ["key", "tasks", "shingles"])

    schema = f"key long, tasks {texts.schema['tasks'].dataType.simpleString()}, shingles binary"
    dealt = texts.mapInArrow(with_sets, schema).select("key", "shingles", F.explode("tasks").alias("task"))
    return materialize(dealt.groupBy("task").applyInArrow(_linked, "a long, b long"), "family-links")


def _large_links(docs: DataFrame, families: DataFrame, limit: int, frequent) -> DataFrame:
    """Links among sets that are larger than ``limit`` or may be similar to such a one.

    Small families share tasks. A large one is dealt into parts, and each part is compared with
    itself and with a few leaders from the whole family. Copies of one text are all linked by
    then. Only members outside the family's main group still have to meet every part.
    """
    members = materialize(families.where(f"size >= {shared_at_least(limit + 1)}"), "families")
    members = _split_families(docs, members, frequent)
    sizes = members.groupBy("family").agg(F.sum("size").alias("total"), F.count("*").alias("n"))
    sizes = materialize(sizes.withColumn("parts", F.ceil(F.col("total") * 2 / GROUP_SHINGLES)), "family-sizes")
    tasks = max(1, int((sizes.agg(F.sum("total")).first()[0] or 0) // GROUP_SHINGLES) * 2)
    shared = members.join(sizes.where("parts <= 2"), "family").select(
        "key", F.array(F.pmod(F.xxhash64("family"), F.lit(tasks))).alias("tasks"))
    links = _links_in_tasks(docs, shared, frequent)

    large = members.join(sized_for_broadcast(sizes.where("parts > 2")), "family")
    large = materialize(large.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts"))), "large-families")
    if large.isEmpty():
        return links
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    leads = F.pmod(F.xxhash64("key", F.lit(1)), F.col("n")) < LEADERS
    met = F.transform(F.when(leads, every).otherwise(F.array("part")), lambda i: F.struct(F.col("family"), i.alias("part")))
    near = _links_in_tasks(docs, large.withColumn("tasks", met), frequent)
    found = connected_components(near).withColumnRenamed("node", "key")
    grouped = materialize(large.join(found, "key", "left").withColumn("component", F.coalesce("component", "key")), "grouped-members")
    main = grouped.groupBy("family", "component").agg(F.count("*").alias("held")).groupBy("family").agg(
        F.max_by("component", F.struct("held", "component")).alias("main"))
    outside = F.col("component") != F.col("main")
    grouped = grouped.join(sized_for_broadcast(materialize(main, "main-groups")), "family")
    rests = grouped.where(outside).groupBy("family").agg(F.ceil(F.sum("size") * 2 / GROUP_SHINGLES).alias("rests"))
    rests = materialize(rests, "members-outside")
    if rests.isEmpty():
        return links.union(near)
    grouped = grouped.join(sized_for_broadcast(rests), "family").withColumn("rest", F.pmod(F.xxhash64("key", F.lit(2)), F.col("rests")))

    def task(part, rest) -> F.Column:
        return F.struct(F.col("family"), part.alias("part"), rest.alias("rest"))

    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1), lambda j: task(F.col("part"), j))
    met = F.when(outside, F.array_union(met, F.transform(every, lambda i: task(i, F.col("rest"))))).otherwise(met)
    return links.union(near).union(_links_in_tasks(docs, grouped.withColumn("tasks", met), frequent))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key."""
    gone = near_duplicate_groups(docs, key, text).where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(sized_for_broadcast(materialize(gone, "near-copies")), key, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))

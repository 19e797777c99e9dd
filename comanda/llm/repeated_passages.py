"""Removing passages that occur more than once in a corpus, byte by byte exact.

A byte goes if a string of 400 bytes around it also starts somewhere else. Every such
string holds a shorter anchor, chosen by content alone, so equal strings have equal
anchors. Strings that share an anchor's place overlap and form a cell. A cell that occurs
twice as a whole is repeated throughout. Other cells meet those with the same anchor in one
task, which sorts their suffixes by hash comparisons and so finds how far each repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.suffix_hashes import BASES, PrefixHashes, nearest
from comanda.llm.text_blocks import Block, binary_array, blocks, give_back_memory, mixed, take_runs, text_bytes
from comanda.operators.lookups import join_hot_split
from comanda.sources.sinks import materialize

SPAN = 400             # bytes of a string that must not occur twice
ANCHOR = 64
STEP = 32              # suffixes compared first; those between follow only where these nearly match
SORT_BYTES = 2 << 20   # cells sorted at once
SORT_STRINGS = 1 << 17  # strings sorted at once, or all that lie equally far from their anchors
HOT_CELLS = 20_000     # an anchor with more cells has its strings compared by a shuffle of their hashes
HOT_SHARE = 0.001      # a cell with more of all cells' rows is joined where they lie


def find_cells(block: Block) -> tuple[np.ndarray, ...]:
    """The cells of a block of texts: anchor hash, text, and where its first string, last string and anchor begin."""
    size = np.diff(block.offsets)
    long = np.flatnonzero(size >= SPAN)
    if not len(long):
        return (np.zeros(0, np.int64),) * 5
    hashes = PrefixHashes(block.data).of_all(ANCHOR)
    least = (mixed(hashes) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, SPAN - ANCHOR + 1  # the least over a sliding window, its width doubled step by step
    while width < wanted:
        more = min(width, wanted - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    starts = take_runs(np.arange(len(least)), block.offsets[long], size[long] - SPAN + 1)
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
    last = np.append(first[1:], len(starts)) - 1
    text = np.searchsorted(block.offsets, starts[first], side="right") - 1
    return hashes[anchor[first]].view(np.int64), text, starts[first], starts[last], anchor[first]


def repeated_ranges(cells: pa.Table, base: int = 0) -> pa.Table:
    """Of each cell that occurs once, the stretch covered by strings that another cell with its anchor holds too."""
    data, offsets = text_bytes(cells["bytes"].combine_chunks().cast(pa.large_binary()))
    group = np.unique(cells["anchor"].to_numpy(), return_inverse=True)[1]
    begin, end = offsets[:-1], offsets[1:]
    anchor = begin + cells["shift"].to_numpy()
    text = PrefixHashes(data, BASES[base])

    # Suffixes at every STEP-th place, counted from the anchor.
    first = begin + (anchor - begin) % STEP
    count = (end - SPAN + STEP - 1 - first) // STEP + 1
    cell = np.repeat(np.arange(len(begin)), count)
    starts = take_runs(np.arange(count.max(initial=0)), np.zeros_like(count), count) * STEP + first[cell]
    place = 2 * SPAN + starts - anchor[cell]
    shared, _ = nearest(text, starts, end[cell], group[cell] * 4 * SPAN + place)
    near = shared > SPAN - STEP
    cell, upper = cell[near], starts[near]

    # Every string that begins up to STEP - 1 bytes before a place that nearly matches. Only strings
    # equally far from their anchors are compared, so a few of these distances are sorted at a time.
    once = cells["n"].to_numpy() == 1
    reach = np.stack([np.full(len(begin), len(data)), np.full(len(begin), -1)])  # first and last repeated string of a cell
    twins = np.zeros_like(reach)
    some = max(1, SORT_STRINGS // max(1, len(upper)))
    for back in range(STEP - 1, -1, -some):
        steps = np.arange(back, max(back - some, -1), -1)
        starts, owner = (upper[:, None] - steps).ravel(), np.repeat(cell, len(steps))
        inside = (starts >= begin[owner]) & (starts <= end[owner] - SPAN)
        starts, owner = starts[inside], owner[inside]
        shared, partner = nearest(text, starts, starts + SPAN, group[owner] * 4 * SPAN + 2 * SPAN + starts - anchor[owner])
        found = np.flatnonzero((shared == SPAN) & once[owner])
        if not len(found):
            continue
        edge = np.append(True, np.diff(owner[found]) != 0)
        for side, at, further in ((0, found[edge], np.less), (1, found[np.append(edge[1:], True)], np.greater)):
            at = at[further(starts[at], reach[side, owner[at]])]
            reach[side, owner[at]], twins[side, owner[at]] = starts[at], starts[partner[at]]
    cell = np.flatnonzero(reach[1] >= 0)
    for mine, other in zip(reach[:, cell], twins[:, cell], strict=True):  # equal hashes must mean equal bytes
        for k in range(0, len(cell), 1000):
            if (data[np.arange(SPAN) + mine[k:k + 1000, None]] != data[np.arange(SPAN) + other[k:k + 1000, None]]).any():
                return repeated_ranges(cells, base + 1)
    shift = cells["start"].to_numpy()[cell] - begin[cell]
    return pa.table({"doc": cells["doc"].take(pa.array(cell)), "start": reach[0, cell] + shift, "end": reach[1, cell] + SPAN + shift})


def _string_hashes(cells: DataFrame) -> DataFrame:
    """Stretches as :func:`repeated_ranges` finds them, by grouping every string's hashes: for very common anchors."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "bytes", SORT_BYTES // 4):
            count = np.diff(block.offsets) - SPAN + 1
            starts = take_runs(np.arange(len(block.data)), block.offsets[:-1], count)
            cell = np.repeat(np.arange(len(count)), count)
            one, two = (PrefixHashes(block.data, base).of(starts, SPAN).view(np.int64) for base in BASES)
            place = block.rows.column("start").to_numpy()[cell] + starts - block.offsets[cell]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), block.rows.column("doc").take(pa.array(cell)), pa.array(place),
                 block.rows.column("start").take(pa.array(cell))], ["one", "two", "doc", "at", "cell"])

    strings = cells.select("doc", "start", "bytes").mapInArrow(hashed, "one long, two long, doc long, at long, cell long")
    strings = materialize(strings, "strings")
    again = strings.groupBy("one", "two").agg(F.count("*").alias("times")).where("times > 1").select("one", "two")
    return strings.join(again, ["one", "two"], "left_semi").groupBy("doc", "cell").agg(
        F.min("at").alias("start"), (F.max("at") + SPAN).alias("end")).select("doc", "start", "end")


def repeated_spans(docs: DataFrame, hot_cells: int = HOT_CELLS) -> DataFrame:
    """Stretches to remove from texts (``doc``, ``text``): ``doc``, ``start`` and ``end`` in bytes; they may overlap."""

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for block in blocks(batches, max_bytes=1 << 20):
            anchor, text, first, last, at = find_cells(block)
            raw, begin = memoryview(block.data), block.offsets[text]
            digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(first.tolist(), (last + SPAN).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(digests, pa.binary()), block.rows.column("doc").take(pa.array(text)),
                 pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32)),
                 pa.array((at - first).astype(np.int32))], ["anchor", "cell", "doc", "start", "last", "shift"])

    cells = docs.mapInArrow(celled, "anchor long, cell binary, doc long, start int, last int, shift int")
    cells = materialize(cells, "cells")
    kinds = materialize(cells.groupBy("cell").agg(
        F.count("*").alias("n"), F.min(F.struct("anchor", "doc", "start", "last", "shift")).alias("one")).select(
        "cell", "n", "one.*"), "cell-kinds")
    again = kinds.where("n > 1").select("cell", "n")
    hot = materialize(again.where(F.col("n") > cells.count() * HOT_SHARE).select("cell"), "hot-cells")
    whole = join_hot_split(cells.select("cell", "doc", "start", "last"), again.select("cell"), "cell", hot)
    whole = whole.select("doc", F.col("start").cast("long"), (F.col("last") + SPAN).cast("long").alias("end"))

    # Cells that differ but share an anchor, unless each of them is repeated anyway.
    open_ = kinds.groupBy("anchor").agg(F.count("*").alias("cells"), F.min("n").alias("least")).where("cells > 1 AND least = 1")
    open_ = materialize(open_.drop("least"), "open-anchors")
    busy = open_.where(F.col("cells") > hot_cells).select("anchor")
    met = join_hot_split(kinds.drop("cell"), open_, "anchor", busy)
    wanted = met.groupBy("doc").agg(F.collect_list(F.struct("anchor", "n", "start", "last", "shift", "cells")).alias("wanted"))
    wanted = materialize(wanted, "open-cells")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=1 << 20):
            lists = block.rows.column("wanted")
            rows, doc = lists.flatten(), lists.value_parent_indices().to_numpy()
            start, last = (rows.field(c).to_numpy().astype(np.int64) for c in ("start", "last"))
            size = last - start + SPAN
            texts = binary_array(take_runs(block.data, block.offsets[doc] + start, size), np.append(0, np.cumsum(size)))
            yield pa.RecordBatch.from_arrays(
                [rows.field("anchor"), rows.field("n"), block.rows.column("doc").take(pa.array(doc)), pa.array(start),
                 rows.field("shift"), rows.field("cells"), texts.cast(pa.binary())], names)

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):  # in order of anchor
            if size > SORT_BYTES:  # a lot ends where an anchor does
                other = batch.column("anchor").to_numpy() != held[-1].column("anchor")[-1].as_py()
                stop = int(np.argmax(other)) if other.any() else len(other)
                held.append(batch.slice(0, stop))
                batch = batch.slice(stop)
                if not len(batch):
                    continue
                yield from repeated_ranges(pa.Table.from_batches(held)).to_batches()
                held, size = [], 0
                give_back_memory()
            held.append(batch)
            size += batch.column("bytes").nbytes
        if held:
            yield from repeated_ranges(pa.Table.from_batches(held)).to_batches()
        held = []
        give_back_memory()

    names = ["anchor", "n", "doc", "start", "shift", "cells", "bytes"]
    # Stretches grow with the corpus, so they are never broadcast.
    parts = docs.join(wanted.hint("merge"), "doc").select("doc", "text", "wanted").mapInArrow(
        cut, "anchor long, n long, doc long, start long, shift int, cells long, bytes binary")
    common = not busy.isEmpty()
    if common:  # read twice then: stored, the texts are shuffled once and each task needs one Python worker
        parts = materialize(parts, "stretches")
    few = parts.where(F.col("cells") <= hot_cells).repartition("anchor").sortWithinPartitions("anchor")
    found = whole.union(few.mapInArrow(ranged, "doc long, start long, end long"))
    return found.union(_string_hashes(parts.where(F.col("cells") > hot_cells))) if common else found


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", hot_cells: int = HOT_CELLS) -> DataFrame:
    """What is left of each text without the strings of 400 bytes that also start anywhere else.

    Returns a row per row of ``docs``: ``key``, ``n_bytes``, ``kept`` (the bytes left;
    a cut may fall inside a character) and ``removed`` (the stretches cut out, merged,
    end excluded). Strings are judged on the texts as given, so every copy of a passage
    goes. A null text is empty; a repeated row counts as another place; texts under 400
    bytes stay as they are; other columns are ignored. ``hot_cells`` changes the plan,
    not the result.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("key", "text"))
    long = docs.where(F.octet_length("text") >= SPAN).select("doc", "text")
    spans = materialize(repeated_spans(long, hot_cells), "repeated-spans")
    spans = materialize(spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lists = block.rows.column("spans")
            rows, doc = lists.flatten(), lists.value_parent_indices().to_numpy()
            change = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(change, block.offsets[doc] + rows.field("start").to_numpy(), 1)
            np.add.at(change, block.offsets[doc] + rows.field("end").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            edge = np.append(gone[1:] != gone[:-1], True) if len(gone) else gone
            edge[block.offsets[1:][np.diff(block.offsets) > 0] - 1] = True
            ends = np.flatnonzero(edge) + 1
            starts = np.append(0, ends)[:-1]
            cut = gone[starts]
            starts, ends = starts[cut], ends[cut]
            text = np.searchsorted(block.offsets, starts, side="right") - 1
            merged = pa.StructArray.from_arrays(
                [pa.array(starts - block.offsets[text]), pa.array(ends - block.offsets[text])], ["start", "end"])
            places = pa.array(np.searchsorted(starts, block.offsets).astype(np.int32))
            left = np.append(0, np.cumsum(~gone))[block.offsets]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), pa.array(np.diff(block.offsets)),
                 binary_array(block.data[~gone], left).cast(pa.binary()), pa.ListArray.from_arrays(places, merged)],
                ["key", "n_bytes", "kept", "removed"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.join(spans.hint("merge"), "doc", "left").select("key", "text", "spans").mapInArrow(
        removed, f"key {kind}, n_bytes long, kept binary, removed array<struct<start: bigint, end: bigint>>"
    ).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere too, and a digest of what is left of it."""
    left = remove_repeated(spark.read.parquet(f"{source_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))

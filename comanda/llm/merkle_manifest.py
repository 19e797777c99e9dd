"""A signed-off state of a dataset: one root hash for all rows, and for each row a proof that it belongs to them.

Rows are leaves of a hash tree per group, and the groups' roots are leaves of one more
tree. Levels are hashed in blocks of 256 neighbours, so a few jobs build a tree of any
height. Proofs come from pointer jumping: each node holds the siblings on its way to an
ancestor, and joining the nodes with themselves doubles that way until it ends at the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.lookups import sized_for_broadcast
from comanda.operators.ranks import shuffle_partitions
from comanda.sources.sinks import materialize

BLOCK_LEVELS = 8                  # levels hashed at once: 256 nodes make a block
BROADCAST_BYTES = 8 * 1024 * 1024  # ancestors sent to every task; more of them are shuffled

# A step towards the root: what is hashed before and after the node's own digest. Without a sibling both are ''.
PROOF = "array<struct<before:string,after:string>>"


def joint_digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """A row's leaf: each value as its length in bytes, a colon and its text, and a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return joint_digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: joint_digest(step["before"], digest, step["after"]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, counted from 0 in each ``tree`` by ``key`` (nulls first), and the tree's ``height``.

    Ranges of rows are counted apart and shifted by the rows before them, so a tree
    with most of the rows is spread over all tasks. Leaves with one key go by digest.
    """
    order = ["key", "digest", "row"]
    ranged = leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(
        shuffle_partitions(leaves.sparkSession), "tree", *order).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "ordered-leaves")
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    size = F.sum("rows").over(tree)
    earlier = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    shifts = counts.select("tree", "range", earlier.alias("earlier"), F.when(
        size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("place", within).join(sized_for_broadcast(shifts), ["tree", "range"]).withColumn(
        "place", F.col("place") + F.col("earlier")).drop("row", "range", "earlier")


def _next_level(digests: Column) -> Column:
    pairs = F.sequence(F.lit(0), ((F.size(digests) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: joint_digest(F.get(digests, i * 2), F.coalesce(F.get(digests, i * 2 + 1), F.lit(""))))


def _sibling(digests: Column, place: Column) -> Column:
    """The proof's step from the node at ``place`` in its block to its parent."""
    other = F.coalesce(F.get(digests, place.bitwiseXOR(1)), F.lit(""))
    first = place % 2 == 0
    return F.struct(F.when(first, "").otherwise(other).alias("before"), F.when(first, other).otherwise("").alias("after"))


def _hashed_blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Blocks of neighbours with all ``levels`` of digests above them, as far as their tree or the block goes."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *[c for c in nodes.columns if c == "about"])))
    blocks = nodes.groupBy("tree", "height", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(members.alias("members"))
    rises = F.filter(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), lambda k: k <= F.col("height") - level)
    levels = F.aggregate(rises, F.array(F.col("members.digest")), lambda made, _: F.concat(
        made, F.array(_next_level(F.element_at(made, -1)))))
    return materialize(blocks.withColumn("levels", levels), "tree-blocks")


def _inner_nodes(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes of ``blocks`` below the next block's level and their tree's root, each with its first step."""
    up = blocks.select("tree", "height", "block", F.posexplode("levels").alias("up", "digests")).where(
        (F.col("up") < BLOCK_LEVELS) & (F.col("up") + level < F.col("height")) & (F.col("up") + level > 0))
    start = F.expr(f"shiftleft(block, {BLOCK_LEVELS} - up)")
    return up.select("tree", (F.col("up") + level).alias("level"), start.alias("start"), "digests",
                     F.posexplode("digests").alias("at", "digest")).select(
        "tree", "level", (F.col("start") + F.col("at")).alias("place"), F.array(_sibling(F.col("digests"), F.col("at"))).alias("proof"))


def _hashed_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Hashes the trees of ``leaves`` (``tree``, ``key``, ``digest`` and what else the caller keeps in ``about``).

    Gives the leaves and the nodes between them and the roots, each with its first step;
    the roots; and the height of the tallest tree.
    """
    nodes = _numbered(leaves)
    blocks = _hashed_blocks(nodes, 0)
    tallest = blocks.agg(F.max("height")).first()[0] or 0
    step = F.when(F.col("height") > 0, F.array(_sibling(F.element_at("levels", 1), F.col("at")))).otherwise(F.array().cast(PROOF))
    first = blocks.select("tree", "height", "levels", F.posexplode("members").alias("at", "leaf")).select(
        "tree", "leaf.place", "leaf.digest", "leaf.about", step.alias("proof"))
    inner, roots, level = _inner_nodes(blocks, 0), None, 0
    while True:
        level += BLOCK_LEVELS
        tops = blocks.select("tree", "height", F.col("block").alias("place"),
                             F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        done = tops.where(F.col("height") <= level).select("tree", F.col("digest").alias("root"))
        roots = roots.unionByName(done) if roots else done
        if tallest <= level:
            return first, inner, roots, tallest
        blocks = _hashed_blocks(tops.where(F.col("height") > level), level)
        inner = inner.unionByName(_inner_nodes(blocks, level))


def _lengthened(nodes: DataFrame, level: Column, ancestors: DataFrame, span: int) -> DataFrame:
    """``nodes`` of ``level``, whose proofs span that many levels, with the proofs of the ancestors there added."""
    ancestors = ancestors.select("tree", F.col("level").alias("_level"), F.col("place").alias("_place"), F.col("proof").alias("_proof"))
    met = [nodes["tree"] == ancestors["tree"], level + span == F.col("_level"), F.shiftright(nodes["place"], span) == F.col("_place")]
    longer = F.when(F.col("_proof").isNull(), F.col("proof")).otherwise(F.concat("proof", "_proof"))
    return nodes.join(sized_for_broadcast(ancestors, max_bytes=BROADCAST_BYTES), met, "left").select(
        *[longer.alias(c) if c == "proof" else nodes[c] for c in nodes.columns])


def _up_to_root(leaves: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """``leaves`` with their proofs to the root of their tree, by doubling the levels that proofs span.

    Only nodes that a later jump lands on are kept, so each round has far fewer of them.
    """
    span = 1
    while span < height:
        nodes = materialize(nodes, "tree-nodes")
        landing = F.col("level") % (2 * span) == span
        leaves = _lengthened(leaves, F.lit(0), nodes.where(F.col("level") == span), span)
        nodes = _lengthened(nodes.where(~landing), F.col("level"), nodes.where(landing), span)
        span *= 2
    return leaves


def with_proofs(rows: DataFrame, digest: str, group: str, key: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the steps that :func:`fold` takes from ``digest`` to the root.

    One tree for each value of ``group`` (nulls are a group, the first), leaves by ascending
    ``key``. Two neighbours are hashed into their parent; a last one without a neighbour is
    hashed alone. The groups' roots, in order of their names' bytes, make the tree above. Rows
    repeated or without a key have leaves of their own. No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves, nodes, roots, height = _hashed_trees(materialize(rows.select(  # stored, so that finding ranges hashes no row again
        name.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("about")), "leaves"))
    tops, above, root, levels = _hashed_trees(roots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.col("tree").alias("about")))
    tops = _up_to_root(tops, above, levels).select(
        F.col("about").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("rest"))
    found = root.first()
    proved = _up_to_root(leaves, nodes, height).join(sized_for_broadcast(materialize(tops, "tree-roots")), "tree")
    return proved.select("about.*", "subroot", F.lit(found and found["root"]).cast("string").alias("root"),
                         F.concat("proof", "rest").alias("proof"))


def verified_rows(rows: DataFrame, columns: list[str], received: dict[str, str] | None = None,
                  key: str = "doc_id", group: str = "lang") -> DataFrame:
    """The manifest of ``rows`` over ``columns``, and whether the rows received still belong to it.

    ``received`` names, for a column that was sent on, the column with what arrived; others
    arrived as they are. Gives ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all
    siblings on the way to the root, left to right, level by level), ``folded_root`` (where the
    received row and the original siblings lead) and ``verified``: that this is the root.
    """
    received = received or {}
    leaves = rows.select(
        F.col(key).alias("key"), F.col(group).cast("string").alias("group"), row_digest(*[F.col(c) for c in columns]).alias("leaf"),
        row_digest(*[F.col(received.get(c, c)) for c in columns]).alias("arrived"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    proved = with_proofs(leaves, "leaf", "group", "key").withColumn("folded_root", fold(F.col("arrived"), F.col("proof")))
    return proved.select(F.col("key").alias(key), "leaf", "subroot", "root", joint_digest(siblings).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

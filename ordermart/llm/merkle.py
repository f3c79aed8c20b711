"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf, the SHA-256 of its values. The leaves of a group, in order, are hashed in
pairs, the results in pairs again, up to one digest for the group. The groups' digests are
joined the same way into the root. Whoever keeps the root can later check a single row from
its proof, the digests beside its way up, without reading any other row.

The trees are built in blocks of neighbouring nodes, ``BLOCK_LEVELS`` levels at once. Proofs
come from pointer jumping. At first a node knows the digests beside the way to an ancestor at
the top of its block. Then all nodes look up what their ancestor knows in the same table,
append it to their own part and point to the ancestor's ancestor. Each round doubles the
distance, so a few joins reach the root from every leaf.

Rows are numbered by their place in one sort over all groups, so a group with most of the rows
is spread over many tasks like any other. Blocks have a fixed number of nodes.

Defined results for odd rows: a null value differs from an empty one, and null ids and groups
come first. Rows that repeat an id are ordered by their leaves; equal rows are leaves of their
own, each with its proof. A group of one row has its leaf for a digest. An empty table gives
an empty result. Other columns pass through if asked for.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import column, small_side
from ordermart.operators.common import materialize

BLOCK_LEVELS = 8  # up to 256 nodes are hashed together


def digest(*parts: Column) -> Column:
    """The SHA-256, in lower-case hexadecimal, of the parts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


# A proof is a text with one word for each level, from the leaf up: the digest that stands before
# (<) or after (>) the node in its pair, or - where the node has none beside it.

def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    side = lambda word, mark: F.when(F.left(word, F.lit(1)) == mark, F.substring(word, 2, 64)).otherwise("")
    up = lambda below, word: digest(side(word, "<"), below, side(word, ">"))
    return F.aggregate(F.filter(F.split(proof, " "), lambda word: word != ""), leaf, up)


def proof_digest(proof: Column) -> Column:
    """One digest over all digests in a proof."""
    return digest(F.translate(proof, "<>- ", ""))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in one sort over all of them."""
    ordered = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33).cast("int")
    held = dict(rows.groupBy(task).count().collect())  # one number for each task of the sort
    before = [0, *accumulate(held.get(t, 0) for t in range(max(held, default=0)))]
    at = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("number", F.element_at(F.lit(before).cast("array<long>"), task + 1) + at).drop("place")


def _pairs(nodes: Column) -> Column:
    """The level above a level of nodes: the digest of each pair, or of an odd last node alone."""
    second = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(second, lambda i: digest(nodes[i - 1], F.coalesce(F.get(nodes, i), F.lit(""))))


def _word(nodes: Column, at: Column) -> Column:
    """The part of a proof about a node in a level of its block."""
    after = F.coalesce(F.concat(F.lit(">"), F.get(nodes, at + 1)), F.lit("-"))
    return F.concat(F.when(at % 2 == 1, F.concat(F.lit("<"), F.get(nodes, at - 1))).otherwise(after), F.lit(" "))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring ``nodes`` of a tree and level together, with all levels up to their top."""
    block = F.shiftright("at", BLOCK_LEVELS).alias("up_at")
    held = nodes.groupBy("tree", "height", "level", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
    steps = F.slice(F.lit(list(range(BLOCK_LEVELS))), F.lit(1), F.col("height") - F.col("level"))
    above = lambda levels, _: F.concat(levels, F.array(_pairs(F.element_at(levels, -1))))
    lowest = F.array(F.transform("nodes", lambda n: n["digest"]))
    held = materialize(held).withColumn("steps", steps).withColumn("up", F.col("level") + F.size("steps"))
    return held.withColumn("levels", F.aggregate("steps", lowest, above))


def _tops(blocks: DataFrame) -> DataFrame:
    """The top node of each block."""
    top = F.element_at("levels", -1)[0].alias("digest")
    return blocks.select("tree", "height", F.col("up").alias("level"), F.col("up_at").alias("at"), top, F.lit(None).alias("row"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """The lowest nodes of the blocks, each with its ``proof`` up to its ancestor at the top."""
    word = lambda i: lambda k: _word(F.col("levels")[k], F.call_function("shiftright", i, k))
    proof = lambda i: F.array_join(F.transform("steps", word(i)), "")
    known = F.transform("nodes", lambda n, i: F.struct(n["at"].alias("at"), n["digest"].alias("digest"), n["row"].alias("row"), proof(i).alias("proof")))
    return blocks.select("tree", "level", "up", "up_at", F.inline(known))


def _jump(nodes: DataFrame, upper: DataFrame) -> DataFrame:
    """``nodes`` with what their ancestor knows added to their proof, pointing to its ancestor."""
    found = (F.col("tree") == F.col("of_tree")) & (F.col("up") == F.col("of_level")) & (F.col("up_at") == F.col("of_at"))
    return nodes.join(upper, found, "left").select(
        "tree", "level", "at", "digest", "row",
        F.concat("proof", F.coalesce("further", F.lit(""))).alias("proof"),
        F.coalesce("next_up", "up").alias("up"),
        F.coalesce("next_at", "up_at").alias("up_at"),
    )


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a tree over each run of ``leaves`` (tree, height, at, digest, row).

    Returns the leaves with the ``proof`` up to their tree's top, and the tops.
    """
    highest = leaves.agg(F.max("height")).first()[0] or 0
    blocks = [_blocks(leaves.withColumn("level", F.lit(0)))]
    for _ in range(BLOCK_LEVELS, highest, BLOCK_LEVELS):
        blocks.append(_blocks(_tops(blocks[-1]).filter("level < height")))
    tops = reduce(DataFrame.unionByName, [_tops(b).filter("level = height") for b in blocks])
    nodes, distance = _nodes(blocks[0]), BLOCK_LEVELS
    if highest > distance:
        upper = materialize(reduce(DataFrame.unionByName, [_nodes(b) for b in blocks[1:]]))
    while distance < highest:
        names = ["of_tree", "of_level", "of_at", "further", "next_up", "next_at"]
        known = small_side(upper.select("tree", "level", "at", "proof", "up", "up_at").toDF(*names))
        nodes, distance = _jump(nodes, known), 2 * distance
        if distance < highest:
            upper = materialize(_jump(upper, known))
    return nodes, tops


def _height(leaves: Column) -> Column:
    """How many levels a tree of so many leaves has above them."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def manifest(rows: DataFrame, leaf: str, keep: list[str], group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``keep`` of each row, with ``leaf``, ``subroot`` (its group's digest), ``root`` and ``proof``.

    ``leaf`` names the column with each row's digest.
    """
    row = F.struct(*[column(c).alias(c) for c in keep]).alias("row")
    rows = materialize(rows.select(column(group).alias("group"), column(order).alias("order"), column(leaf).alias("digest"), row))
    rows = _numbered(rows, ["group", "order", "digest"])
    groups = materialize(rows.groupBy("group").agg(F.min("number").alias("tree"), _height(F.count("*")).alias("height")))
    trees = small_side(groups.withColumnRenamed("group", "of_group"))
    placed = rows.join(trees, F.col("group").eqNullSafe(F.col("of_group")))
    leaves, tops = _trees(placed.select("tree", "height", (F.col("number") - F.col("tree")).alias("at"), "digest", "row"))

    tops = _numbered(materialize(tops.select(F.struct("tree").alias("row"), "digest", "tree")), ["tree"])
    height = _height(F.lit(groups.count()))
    subroots, root = _trees(tops.select(F.lit(0).alias("tree"), height.alias("height"), F.col("number").alias("at"), "digest", "row"))
    known = subroots.select(F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("further"))
    known = small_side(materialize(known.crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))))
    return leaves.join(known, "tree").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "further").alias("proof")
    )

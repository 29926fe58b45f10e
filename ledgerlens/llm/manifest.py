"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf. The leaves of a tree are taken in order, and every ``ARITY``
consecutive digests are hashed to their parent until one is left. A block of
``ARITY ** DEPTH`` aligned leaves keeps each level as one string of concatenated
hex digests, so parents are hashes of substrings of fixed width, and the
siblings of a node are what flanks it in its substring. The last digest of each
block is a leaf of the next round, so no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources.storage import new_run_dir, stage

ARITY = 3
DEPTH = 5
#: Characters of a SHA-256 digest in hex.
DIGEST = 64
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values of a row: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """The siblings of a path as one string of digests, from the leaf's up to the root's."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def number_rows(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add ``place``, the number of rows of the same ``tree`` that come before, and ``size``, the rows of the tree.

    Rows are sorted by range, so a tree may span many partitions and none is gathered in one task.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stage(ordered.withColumn("_row", F.monotonically_increasing_id()), path)
    numbered = numbered.withColumn("_part", F.shiftrightunsigned("_row", 33))
    runs = numbered.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_run"))
    tree = Window.partitionBy("tree")
    before = F.sum("_run").over(tree.orderBy("_part")) - F.col("_run")
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_run").over(tree).alias("size"))
    return numbered.join(runs, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def parents(level: Column) -> Column:
    """The next level of a block: a digest for every ``ARITY`` digests of this one, and for what is left at its end."""
    width = ARITY * DIGEST
    starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(width)), 256)), "")


def block_levels(nodes: Column, whole: Column) -> Column:
    """All levels of a block, from its leaves to one digest; ``whole`` tells that the block is a whole tree."""
    leaves = F.array_join(F.transform(nodes, lambda n: n["digest"]), "")

    def add(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when(whole & (F.length(last) == DIGEST), levels).otherwise(F.concat(levels, F.array(parents(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.array(leaves), add)


def block_path(levels: Column, index: Column) -> Column:
    """Siblings of the leaf at ``index`` of a block on each of its levels but the last."""

    def step(level: Column, height: Column) -> Column:
        at = F.floor(index / F.pow(F.lit(ARITY), height))
        own = at % ARITY
        left = F.substring(level, ((at - own) * DIGEST + 1).cast("int"), (own * DIGEST).cast("int"))
        right = F.substring(level, ((at + 1) * DIGEST + 1).cast("int"), ((ARITY - 1 - own) * DIGEST).cast("int"))
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def climb(nodes: DataFrame, run_dir: str) -> list[DataFrame]:
    """Hash nodes (tree, size, place, digest, item) block by block, round by round, until each tree has one digest."""
    rounds = []
    while not rounds or not nodes.isEmpty():
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "item")))
        block = F.floor(F.col("place") / ARITY**DEPTH).alias("block")
        blocks = nodes.groupBy("tree", "size", block).agg(members.alias("nodes"))
        blocks = blocks.withColumn("whole", F.col("size") <= ARITY**DEPTH).withColumn("levels", block_levels(F.col("nodes"), F.col("whole")))
        blocks = stage(blocks.withColumn("top", F.element_at("levels", -1)), f"{run_dir}/{len(rounds)}")
        rounds.append(blocks)
        nodes = blocks.where(~F.col("whole")).select(
            "tree", F.ceil(F.col("size") / ARITY**DEPTH).alias("size"), F.col("block").alias("place"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("item")
        )
    return rounds


def tree_roots(rounds: list[DataFrame]) -> DataFrame:
    """(tree, height, top): the last digest of every tree and the round that reached it."""
    found = [blocks.where("whole").select("tree", F.lit(i).alias("height"), "top") for i, blocks in enumerate(rounds)]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def descend(rounds: list[DataFrame], ends: DataFrame) -> DataFrame:
    """(tree, place, item, digest, path, end) for the nodes of the first round.

    ``ends`` (tree, height, path, end) holds how the way goes on from the root of each tree.
    """
    above = None
    for height, blocks in reversed(list(enumerate(rounds))):
        way = ends.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("block"), "path", "end")
        way = way if above is None else way.union(above.select("tree", F.col("place").alias("block"), "path", "end"))
        joined = blocks.join(way, ["tree", "block"])
        opened = F.transform(
            "nodes",
            lambda n: F.struct(n["place"], n["item"], n["digest"], F.concat(block_path(F.col("levels"), n["place"] % ARITY**DEPTH), F.col("path")).alias("path")),
        )
        above = joined.select("tree", "end", F.explode(opened).alias("n")).select("tree", "n.*", "end")
    return above


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to the leaves (doc_id, source, leaf) of a dataset.

    Each source is a tree, with its leaves in order of ``doc_id``; the roots of
    the sources, in order of their names, are the leaves of the last tree. A
    NULL source is one of its own and comes first. ``path`` leads to ``root``.
    Rows that repeat a ``doc_id`` are leaves of their own, in order of their
    digests; a NULL ``doc_id`` comes first. Other columns pass through, except
    any named ``subroot``, ``root`` or ``path``, which are replaced. An empty
    table has no rows and no root.
    """
    run_dir = new_run_dir(leaves.sparkSession, "manifest")
    others = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), F.struct(*others).alias("item"))
    rows = stage(rows, f"{run_dir}/digests")
    rounds = climb(number_rows(rows, ["key", "digest"], f"{run_dir}/leaves"), f"{run_dir}/sources")

    tops = tree_roots(rounds).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"), F.struct("tree", "height", "top").alias("item"))
    last = climb(number_rows(tops, ["key"], f"{run_dir}/tops"), f"{run_dir}/root")
    end = tree_roots(last).select("tree", "height", F.array().cast(PATH).alias("path"), F.struct(F.col("top").alias("root")).alias("end"))
    ways = descend(last, end).select("item.tree", "item.height", "path", F.struct(F.col("item.top").alias("subroot"), "end.root").alias("end"))
    return descend(rounds, stage(ways, f"{run_dir}/ways")).select("item.*", "end.subroot", "end.root", "path")

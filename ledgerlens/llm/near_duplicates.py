"""Jaccard similarity join of documents on word shingles, with banded MinHash.

Each document has one label per tree, a hash of a fixed number of MinHash values.
Documents that share a label are candidates. The number of values is the largest
up to ``max_depth`` at which a pair at the threshold shares a label in some tree
with probability ``recall``.

Candidates only tell which documents can be similar at all. They are linked to
the smallest document with the same label, so a very common label gives as many
links as members. Inside each connected set of candidates, the exact
similarity of every two texts is then taken from their shingles, tile by tile,
and only sums leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text import BASE, Words, extend, map_batches, mix, sorted_groups, text_chunks
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

SHINGLE = 5
THRESHOLD = 0.8
TREES = 24
MAX_DEPTH = 8
RECALL = 0.999
TILE = 1024
COLUMNS = 4096


def prefix_depth(trees: int = TREES, max_depth: int = MAX_DEPTH, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that still finds pairs at the threshold with the wanted probability."""
    depth = max_depth
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of the distinct word shingles of each text, sorted, and where each text's begin.

    A text of fewer words than ``size`` has one shingle of all its words.
    """
    words = Words(data, offsets)
    count = np.diff(words.first)
    keys = []
    for n in range(1, size + 1):
        hashes, whole = words.grams(n)
        at = np.flatnonzero(whole) if n == size else words.first[:-1][count == n]
        rows = np.searchsorted(words.first, at, "right") - 1
        keys.append((rows.astype(np.uint64) << np.uint64(48)) | (hashes[at] >> np.uint64(16)))
    keys = np.unique(np.concatenate(keys))
    starts = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64(2**48 - 1), starts


def signatures(docs: DataFrame, size: int, trees: int, depth: int) -> DataFrame:
    """(doc_id, set_a, set_b, labels): a 128-bit key of the shingle set, and the prefix of each tree as one number.

    A text without words has no labels.
    """
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 2**31, trees * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, trees * depth, dtype=np.uint32)

    def results(texts: pa.Array) -> list[pa.Array]:
        keys = np.zeros((len(texts), 2), np.uint64)
        labels = np.zeros((len(texts), trees), np.uint64)
        worded = np.zeros(len(texts), bool)
        for first, data, offsets in text_chunks(texts):
            hashes, starts = shingles(data, offsets, size)
            rows = np.flatnonzero(np.diff(starts))
            if not len(rows):
                continue
            own, at = first + rows, starts[rows]
            worded[own] = True
            mixed = mix(hashes)
            keys[own, 0] = np.add.reduceat(mixed, at)
            keys[own, 1] = np.add.reduceat(mix(mixed + BASE), at)
            points = (mixed >> np.uint64(32)).astype(np.uint32)
            for tree in range(trees):
                prefix = np.full(len(rows), tree + 1, np.uint64)
                for i in range(tree * depth, (tree + 1) * depth):
                    least = np.minimum.reduceat(points * factors[i] + shifts[i], at)
                    prefix = mix(prefix * BASE + least)
                labels[own, tree] = prefix
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(worded * trees)]), pa.int32()), pa.array(labels[worded].reshape(-1).view(np.int64))
        )
        return [*(pa.array(np.ascontiguousarray(keys[:, i]).view(np.int64)) for i in (0, 1)), lists]

    fields = [StructField("set_a", LongType()), StructField("set_b", LongType()), StructField("labels", ArrayType(LongType()))]
    return extend(docs.select("doc_id", "text"), fields, results, keep_text=False)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each set on the left with each on the right."""
    flat = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(left) + len(right), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        block[rows[a:b], column[a:b] - first] = 1
        common += block[: len(left)] @ block[len(left) :].T
    return common


def compare_tiles(threshold: float):
    """Function for sorted tile pairs: links of each document in the pair, and its smallest connected document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
            nodes, once = np.unique(group.column("node").to_numpy(), return_index=True)
            tile, copies = group.column("tile").to_numpy()[once], group.column("copies").to_numpy()[once]
            sets = group.column("shingles").take(pa.array(once)).to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in sets]
            sides = [np.flatnonzero(tile == i), np.flatnonzero(tile == j)]
            common = common_counts(*([sets[k] for k in side] for side in sides))
            sizes = np.array([len(x) for x in sets])
            union = sizes[sides[0]][:, None] + sizes[sides[1]][None, :] - common
            linked = common >= (threshold - 1e-9) * union
            if i == j:
                np.fill_diagonal(linked, False)
            links = np.zeros(len(nodes), np.int64)
            links[sides[0]] = linked @ copies[sides[1]]
            if i != j:
                links[sides[1]] = linked.T @ copies[sides[0]]
            root = nodes.copy()
            a, b = np.nonzero(linked)
            a, b = sides[0][a], sides[1][b]
            while len(a):
                before = root.copy()
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
                if (before == root).all():
                    break
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(root), group.column("tiles").take(pa.array(once)).combine_chunks()], ["node", "links", "root", "tiles"])

    return run


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    size: int = SHINGLE,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    recall: float = RECALL,
) -> DataFrame:
    """(doc_id, class_id, n_links) for every document.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of at least ``threshold`` with this one, exact copies included.
    ``class_id`` is the smallest ``doc_id`` that links lead to. A text that is
    NULL, empty or without words has no links. ``doc_id`` must name one text;
    rows that repeat it count as copies. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "near-duplicates")
    signed = stage(signatures(docs, size, trees, prefix_depth(trees, max_depth, threshold, recall)), f"{run_dir}/signatures")
    worded = signed.where(F.size("labels") > 0)
    sets = worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    sets = stage(sets, f"{run_dir}/sets")

    labelled = worded.join(sets.select("node", "copies"), F.col("doc_id") == F.col("node"), "left_semi")
    labelled = labelled.select(F.col("doc_id").alias("node"), F.explode("labels").alias("label"))
    heads = labelled.groupBy("label").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last").select("label", "head")
    candidates = labelled.join(heads, "label").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    grouped = connected_components(candidates, f"{run_dir}/candidates")

    counts = grouped.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = grouped.join(counts, "component").join(sets.select("node", "copies"), "node")
    members = members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))

    def shingle_sets(texts: pa.Array) -> list[pa.Array]:
        out = []
        for _, data, offsets in text_chunks(texts):
            hashes, starts = shingles(data, offsets, size)
            out += [hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])]
        return [pa.array(out, pa.binary())]

    whole = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    whole = extend(whole, [StructField("shingles", BinaryType())], shingle_sets, keep_text=False)
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    paired = whole.select("*", other).select(
        "component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "node", "copies", "tile", "tiles", "shingles"
    )
    dealt = paired.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    compared = stage(map_batches(dealt, compare_tiles(threshold), "node long, links long, root long, tiles int"), f"{run_dir}/compared")

    linked = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = compared.where("tiles = 1").select("node", F.col("root").alias("component"))
    spread = connected_components(compared.where("tiles > 1").select(F.col("node").alias("a"), F.col("root").alias("b")), f"{run_dir}/links")
    classes = sets.join(linked, "node", "left").join(roots.union(spread), "node", "left").select(
        "set_a",
        "set_b",
        F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = worded.join(classes, ["set_a", "set_b"]).select("doc_id", "class_id", "n_links")
    alone = signed.where(F.size("labels") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest ``doc_id`` stays."""
    dropped = find_near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of similar documents of every document."""
    return find_near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest
from ledgerlens.llm.manifest import build_manifest, fold, row_digest, siblings

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def climbed(digests):
    """The root over a list of digests, and the siblings of each on the way there."""
    paths = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf] += [digests[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        digests = [H(*(digests[i] for i in run)) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("depth", [2, 5])
def test_roots_and_proofs_equal_hashing_by_hand(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)
    sizes = {None: 1, "": 2, "b": 3, "B": 4, "é": 10, "z": 28, "zz": 131}
    rows = [(crc32(f"{s} {i}".encode()), s, None if i % 7 == 3 else "é" * i, "x") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(5)
    leaves = docs.select("doc_id", "source", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), "root", F.lit(7).alias("size"))
    got = {r["doc_id"]: r for r in build_manifest(leaves).select("*", siblings(F.col("path")).alias("siblings"), fold(F.col("leaf"), F.col("path")).alias("folded")).collect()}

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    ordered = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r[:3] for r in rows if r[1] == s) for s in ordered}
    built = {s: climbed([H(*map(value, r)) for r in trees[s]]) for s in ordered}
    root, upper = climbed([built[s][0] for s in ordered])
    assert len(got) == len(rows)
    for s, above in zip(ordered, upper):
        for (doc_id, *_), path in zip(trees[s], built[s][1]):
            row = got[doc_id]
            assert (row["subroot"], row["root"], row["folded"], row["siblings"], row["size"]) == (built[s][0], root, root, "".join(path + above), 7)


def test_changed_rows_fail_and_odd_tables_work(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (2, None, None)], "doc_id long, source string, text string")
    leaves = docs.select("*", row_digest(F.col("text")).alias("leaf"))
    rows = build_manifest(leaves).select("*", (fold(row_digest(F.concat("text", F.lit("!"))), F.col("path")) == F.col("root")).alias("same")).collect()
    assert len(rows) == 4 and len({r["root"] for r in rows}) == 1
    assert [r["same"] for r in rows if r["text"]] == [False] * 3 and [r["same"] for r in rows if not r["text"]] == [True]
    assert build_manifest(leaves.limit(0)).count() == 0
    [alone] = build_manifest(leaves.where("doc_id = 2")).collect()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["path"] == []

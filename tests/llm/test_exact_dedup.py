import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import drop_copies, find_copies, text_digest, track_digests

TEXTS = ["a  b", "a b", "a\n\tb", "a b ", None, "", " ", "c", "c", "A b", "é ", "é ", "long " * 50_000, "long\n" * 50_000]


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", t or "")].append(i)
    return {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("digest", [text_digest, lambda t: F.substring(F.sha2(t, 256), 1, 1), lambda t: F.lit("same")])
def test_copies_are_equal_texts_whatever_the_digest(spark, digest):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    rows = find_copies(docs.repartition(3), digest).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == expected(TEXTS)
    assert len(rows) == len(TEXTS)


def test_digest_is_of_the_normal_text(spark):
    row = find_copies(spark.createDataFrame([(5, "a \n b")], "doc_id long, text string")).first()
    assert row["digest"] == hashlib.sha256(b"a b").hexdigest()


def test_drop_copies_keeps_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x", 7), (1, "x", 7), (2, "x", 8), (3, "y", None)], "doc_id long, text string, kept int")
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [(1, "x", 7), (1, "x", 7), (3, "y", None)]
    assert drop_copies(docs.limit(0)).count() == 0


def test_state_outlives_a_restart(spark, tmp_path):
    arrive = lambda rows: spark.createDataFrame(rows, "digest string, doc_id long, locator string").write.mode("append").parquet(f"{tmp_path}/in")
    for rows in ([("d", 5, "f1"), ("e", 9, "f1")], [("d", 3, "f2"), ("d", 8, "f2")]):
        arrive(rows)
        stream = spark.readStream.schema("digest string, doc_id long, locator string").parquet(f"{tmp_path}/in")
        track_digests(stream, f"{tmp_path}/state", f"{tmp_path}/out")
    latest = spark.read.parquet(f"{tmp_path}/out").where("digest = 'd'").orderBy(F.desc("group_size")).first()
    assert (latest["first"]["doc_id"], latest["first"]["locator"], latest["group_size"]) == (3, "f2", 3)

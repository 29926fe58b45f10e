import pickle
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import BLOCK_BYTES, Automaton, contaminated, cut_overlaps, find_overlaps, hit_words

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found - {None})


@pytest.mark.parametrize("window, block_bytes", [(13, 1 << 20), (4, 1 << 20), (4, 300)])
def test_overlaps_equal_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    make = lambda n: " ".join(rng.choice(["ab", "Ab", "é", "x1", "the", "of"]) for _ in range(n))
    items = [(f"i{k}", make(rng.choice([1 if k == 3 else 6, 6, 9, 20, 30]))) for k in range(12)] + [("none", None), ("empty", "."), (None, make(25)), ("i2", make(14))]
    texts = [make(rng.randrange(60)) + ", " + rng.choice(items)[1].__str__() + "!\n" + make(rng.randrange(20)) for _ in range(60)]
    texts += [None, "", "...", texts[0], texts[0], "ab" * 50_000 + " " + make(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("N_WORDS", F.lit("taken"))
    docs = docs.union(docs.where("doc_id = 1"))
    found = find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"), window, block_bytes)
    rows = found.select("doc_id", "n_words", hit_words(F.col("overlaps")), "overlap_items").collect()
    assert len(rows) == len(texts) + 1
    for doc_id, *got in rows:
        assert tuple(got) == brute_force(texts[doc_id], items, window)


def test_coverage_rule_and_cut_text(spark):
    item = " ".join(f"w{i}" for i in range(20))
    filler = lambda n: " ".join(f"f{i}" for i in range(n))
    texts = [f"{filler(380)} {item}", f"{filler(381)} {item}", f"Ünd {item.upper()}! end", filler(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r[0] for r in found.orderBy("doc_id").select(contaminated()).collect()] == [True, False, True, False]
    assert [r["text"] for r in cut_overlaps(found).orderBy("doc_id").collect()] == [f"{filler(380)} ", f"{filler(381)} ", "Ünd ! end", filler(50)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_overlaps(docs, items.limit(0)).first()["overlaps"] == []
    assert find_overlaps(docs.limit(0), items).count() == 0


def test_full_block_of_items_fits_a_worker():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(3000)]
    items = [(str(k), " ".join(rng.choices(vocabulary, k=100))) for k in range(600)]
    arrays = len(pickle.dumps(Automaton(items)))
    assert arrays * BLOCK_BYTES / sum(len(text) for _, text in items) < 300 << 20

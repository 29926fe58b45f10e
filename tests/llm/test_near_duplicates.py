import random
import re

import pytest

from ledgerlens.llm import near_duplicates
from ledgerlens.llm.near_duplicates import find_near_duplicates, keep_one_of_each, prefix_depth


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    links = {i: [j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


@pytest.mark.parametrize("tile", [1024, 7])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for size in (40, 12, 3, 2, 1, 1, 1, 1):
        base = [word() for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(200)] = word()
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), texts[0] + " " + word(), None, "", "?!", "one two", "One, two", "one two three", "solo", " ".join(word() for _ in range(30_000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int").repartition(3)
    rows = find_near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_keep_one_of_each(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(4, text, "a"), (2, text + " end", "b"), (9, "other", None), (10, None, None)], "doc_id long, text string, node string")
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == {2, 9, 10}
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_prefix_is_the_longest_that_reaches_the_recall():
    depth = prefix_depth(24, 8, 0.8, 0.999)
    found = lambda d: 1 - (1 - 0.8**d) ** 24
    assert found(depth) >= 0.999 > found(depth + 1)

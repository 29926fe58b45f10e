import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import group_variants, letter_runs


def expected(words, min_length, min_count):
    """Near words, forms and roots by comparing every two words."""
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_length and c >= min_count}
    letters = {c for w in n for c in w}

    def edits(w):
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {w}

    near = {w: sorted((-n[v], v) for v in edits(w) if v in n) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("slice_bytes, edits", [(8 << 20, 1 << 19), (64, 50)])
def test_variants_equal_comparing_every_two_words(spark, monkeypatch, slice_bytes, edits):
    monkeypatch.setattr(spelling, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(spelling, "PASS_BYTES", 40 * slice_bytes)
    monkeypatch.setattr(spelling, "EDITS", edits)
    rng = random.Random(3)
    words = [None, "", "é", "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999]
    for _ in range(300):
        word = "".join(rng.choice("abéß𝒳") for _ in range(rng.randrange(3, 8)))
        words += [word] * rng.choice([1, 2, 3, 25, 300])
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = [tuple(r) for r in group_variants(table, min_length=3).collect()]
    want = expected(words, 3, 2)
    assert len(got) == len(want) and set(got) == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_runs_of_letters_and_empty_tables(spark):
    texts = spark.createDataFrame([("Straßen-ÀÉx_abcdefG1 ABCdefgh short", 1), (None, 2), ("", 3)], "text string, id int")
    rows = texts.orderBy("id").select(letter_runs(F.col("text"))).collect()
    assert [r[0] for r in rows] == [["straßen", "abcdefg", "abcdefgh"], None, []]
    assert group_variants(texts.select(F.col("text").alias("word")).limit(0)).count() == 0


def test_filters_miss_nothing():
    words = [f"word{i}" for i in range(5000)]
    hashes = spelling.word_hashes(words)
    lanes = spelling.build_filter(hashes, 200)
    assert len(spelling.hits(lanes, hashes)) == 5000
    others = spelling.word_hashes([f"other{i}" for i in range(100_000)])
    assert len(spelling.hits(lanes, others)) < 1000
    assert len(np.unique(hashes)) == 5000

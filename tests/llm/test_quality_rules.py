import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import quality_rules
from ledgerlens.llm.quality_rules import CORE, CORE_FACTOR, SPREADS, document_quality_job, judge_quality, text_statistics

SCHEMA = "doc_id long, source string, lang string, text string, distance string"


def counted(text):
    """The statistics of a text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_counting_by_hand(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é𝒳", "#", "<", " ", " ", "\n", "\r\n", "\t", "\x0b", " "]) for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [None, "", " \n ", "a b", "a b c", "a a a a", "x " * 30_000]
    rows = text_statistics(spark.createDataFrame([(i, None, "en", t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r["doc_id"]: tuple(r)[3:] for r in rows} == {i: counted(t) for i, t in enumerate(texts)}


def robust_distances(x):
    """Concentration steps in numpy, from the same starts."""
    best = None
    for start in range(5):
        z = (x - np.median(x, axis=0)) / SPREADS
        d = (z**2).sum(axis=1) if start == 4 else z[:, start] ** 2
        for _ in range(50):
            core = x[d <= np.sort(d)[int(np.ceil(CORE * len(d))) - 1]]
            covariance = CORE_FACTOR * np.cov(core.T, bias=True) + np.diag(np.square(SPREADS))
            off = x - core.mean(axis=0)
            d = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
        if best is None or np.linalg.det(covariance) < best[0] - 1e-12:
            best = np.linalg.det(covariance), d
    return best[1]


def test_distances_equal_those_of_numpy(spark):
    rng = random.Random(8)
    word = lambda junk: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9 if not junk else 20))) + rng.choice(["", "", "|"] if junk else [""] * 40 + ["#"])
    rows = [(i, "s", "en", " ".join(word(i % 6 == 0) for _ in range(rng.randrange(60, 90))), None) for i in range(240)]
    got = sorted(judge_quality(spark.createDataFrame(rows, SCHEMA)).collect())
    n, chars, symbols, lines, repeats = np.array([counted(r[3]) for r in rows], float).T
    want = robust_distances(np.column_stack([np.log(chars / n), np.log1p(symbols / n), np.sqrt(lines / n), np.sqrt(repeats / n)]))
    assert [r["distance"] for r in got] == pytest.approx(want, rel=0.02)
    assert [r["kept"] for r in got] == [r["doc_id"] % 6 != 0 for r in got]


def test_good_documents_stay_and_junk_goes(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = document_quality_job(spark, sf_small).join(labels, "doc_id").where("not base_failed").select("quality", "kept").collect()
    share = lambda quality: np.mean([r["kept"] for r in rows if r["quality"] == quality])
    assert share(1) > 0.99 and share(0) < 0.1


def test_odd_rows_and_small_sources(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, None, text, "x"), (1, None, None, text, "x"), (2, "a", None, text, "x"), (None, "", "", text, "x"), (3, "a", "en", None, "x"), (4, "a", "en", "one two " * 40, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r["doc_id"] or 0, r["base_failed"], r["kept"]) for r in judge_quality(docs).collect()))
    assert found == [(0, False, True), (1, False, True), (1, False, True), (2, False, True), (3, True, False), (4, True, False)]
    assert judge_quality(docs.limit(0)).count() == 0
    assert judge_quality(docs.where("text is null")).count() == 1
    assert quality_rules.MIN_DOCUMENTS > len(rows)

import random

import pytest

from ledgerlens.llm import blocks
from ledgerlens.llm.repeated_strings import merge_runs, remove_repeated_strings


def expected(texts, length):
    first = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for i, d in data:
        for a in range(len(d) - length + 1):
            first[d[a : a + length]] = min(i, first.get(d[a : a + length], i))
    out = {}
    for i, d in data:
        gone = set()
        for a in range(len(d) - length + 1):
            if first[d[a : a + length]] < i:
                gone |= set(range(a, a + length))
        spans = [a for a in sorted(gone) if a - 1 not in gone]
        out[i] = len(d), len(gone), len(spans), bytes(b for a, b in enumerate(d) if a not in gone)
    return out


@pytest.mark.parametrize("length, block", [(50, 4 << 20), (50, 3000), (9, 2000)])
def test_cuts_equal_brute_force(spark, monkeypatch, length, block):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    rng = random.Random(length + block)
    make = lambda n, letters="abcdé \n": "".join(rng.choice(letters) for _ in range(n))
    shared = [make(n) for n in (49, 50, 51, 60, 99, 300, 700)] + ["=" * 120, "ab" * 40, make(300, "ab")]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared)
            a = rng.randrange(len(piece) // 2)
            parts += [make(rng.randrange(40)), piece[a : rng.randrange(a, len(piece) + 1)] if rng.random() < 0.5 else piece]
        texts.append("".join(parts))
    texts += [None, "", "x", shared[1], shared[1], shared[5] * 30, "a\x00" * 60, "a\x00" * 60]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in remove_repeated_strings(docs, length).collect()}
    assert got == expected(rows, length)


def test_no_rows_and_rows_without_repeats(spark):
    docs = spark.createDataFrame([(1, "a" * 200), (1, "a" * 200)], "doc_id long, text string")
    assert [len(r["removed"]) for r in remove_repeated_strings(docs).collect()] == [0, 0]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_merged_runs_are_in_order():
    rng = random.Random(1)
    runs, coded = [], []
    for _ in range(11):
        run = sorted({bytes(rng.choice(b"ab\xff") for _ in range(8)) for _ in range(rng.randrange(60))})
        same = [next((k for k in range(8) if a[k] != b[k]), 8) if a else 0 for a, b in zip([b"", *run], run)]
        runs += [(s, i) for s in run for i in [len(coded)]]
        coded.append((bytes(same), b"".join(s[k:] for s, k in zip(run, same))))
    of, shared, distinct = merge_runs(coded, 8)
    assert distinct == sorted({s for s, _ in runs})
    assert of == [i for _, i in sorted(runs)]
    assert sum(k < 8 for k in shared) == len(distinct)

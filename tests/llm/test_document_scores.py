import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import blocks
from ledgerlens.llm.document_scores import BACKOFF, MIN_COUNT, document_scores_job, score_documents


def expected(texts, good):
    """Losses of both models for each text, from counts of all other texts."""
    split = {i: re.findall(r"[\wé]+|[^\s\w]+", (t or "").lower()) for i, t in texts.items()}
    types = len({w for words in split.values() for w in words})
    out = {}
    every = Counter(w for words in split.values() for w in words)
    for i, words in split.items():
        losses = []
        for members in (good, set(split)):
            others = [split[j] for j in members if j != i]
            single = Counter(w for o in others for w in o)
            pairs = Counter(p for o in others for p in zip(o, o[1:]))
            size = sum(single.values()) + types + 1
            rare = sum(n for w, n in single.items() if every[w] < MIN_COUNT)
            total = 0
            for before, word in zip([None, *words], words):
                if every[word] - words.count(word) < MIN_COUNT:
                    total -= math.log2((rare + 1) / size)
                    continue
                p = (single[word] + 1) / size
                context = single[before] if before else 0
                total -= math.log2((pairs[before, word] + BACKOFF * p) / (context + BACKOFF))
            losses.append(total / len(words) if words else None)
        out[i] = losses
    return out


@pytest.mark.parametrize("block", [4 << 20, 600])
def test_losses_equal_counting_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    rng = random.Random(block)
    texts = {i: " ".join(rng.choice("Aa b c d e f gh é a!! ... |".split()) for _ in range(rng.randrange(40))) for i in range(50)}
    texts |= {50: None, 51: "", 52: "new words only", 54: "rare twins", 55: "rare twins", 53: "a b " * 4000}
    good = {i for i in texts if i % 3 == 0}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string").repartition(3)
    targets = spark.createDataFrame([(i,) for i in [*good, 999]], "doc_id long")
    rows = {r["doc_id"]: r for r in score_documents(docs, targets).collect()}
    for i, (target, background) in expected(texts, good).items():
        if target is None:
            assert rows[i]["score"] is None
        else:
            assert (rows[i]["target_loss"], rows[i]["background_loss"]) == pytest.approx((target, background))
            assert rows[i]["score"] == pytest.approx(background - target)
    assert score_documents(docs.limit(0), targets).count() == 0
    assert score_documents(docs, targets.limit(0)).where("score is not null").count() == sum(r["score"] is not None for r in rows.values())


def test_good_documents_score_higher(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = document_scores_job(spark, sf_small).join(labels, "doc_id").where("score is not null").select("score", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    better = sum(a > b for a in good for b in bad) / (len(good) * len(bad))
    print("area under the curve", better)
    assert better > 0.7

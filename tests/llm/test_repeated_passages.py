import random
import re
import unicodedata

import pytest

from ledgerlens.llm import blocks
from ledgerlens.llm.repeated_passages import DIGEST, block_digests, remove_repeated_passages
from ledgerlens.llm.text import map_batches


def units(text):
    """(start, end, words) of each unit that has words, in UTF-8 bytes."""
    mark = lambda c: "\x1e" if c in "。！？" else ")" if unicodedata.category(c) in ("Pe", "Pf") else "," if unicodedata.category(c)[0] == "P" else c
    data = b"".join(c.encode() if c < "\x80" else mark(c).encode() * (len(c.encode()) if mark(c) != c else 1) for c in text)
    bounds = [0, *(m.end() for m in re.finditer(rb"""\n|(?:\x1e|[.!?](?![0-9A-Za-z\x80-\xFF]))[]"')}*_.!?\x1e]*""", data)), len(data)]
    found = []
    for a, b in zip(bounds, bounds[1:]):
        words = tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), data[a:b])))
        if words:
            found.append((a, words))
    ends = [a for a, _ in found[1:]] + [len(data)]
    return [(a, b, w) for (a, w), b in zip(found, ends)]


def expected(rows, min_bytes):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data, run, gone = (text or "").encode(), [], []
        for a, b, words in [*units(text or ""), (0, 0, None)]:
            if words in seen:
                run.append((a, b, sum(map(len, words))))
                continue
            if sum(n for _, _, n in run) >= min_bytes:
                gone.append((run[0][0], run[-1][1]))
            run = []
            seen.add(words) if words else None
        kept = data
        for a, b in reversed(gone):
            kept = kept[:a] + kept[b:]
        out[i] = gone, kept.decode()
    return out


@pytest.mark.parametrize("block", [4 << 20, 1500])
def test_cuts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    rng = random.Random(block)
    sentence = lambda: " ".join(rng.choice(["a", "Bé", "c1", "the"]) + rng.choice(["", ","]) for _ in range(rng.randrange(1, 9))) + rng.choice([". ", "!\n", "\n", "? ", ".x ", '." ', ".*** ", ".)b ", ".” ", "。", "。」"])
    passages = ["".join(sentence() for _ in range(8)) for _ in range(6)]
    texts = ["".join(rng.choice([sentence(), sentence(), rng.choice(passages), "... \n\n"]) for _ in range(rng.randrange(9))) for _ in range(80)]
    texts += [None, "", "?!", passages[0], passages[0].upper(), passages[1] * 2, passages[2] * 400]
    rows = list(zip(rng.sample(range(500), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, removed int").repartition(3)
    got = {r["doc_id"]: ([tuple(s) for s in r["removed"]], bytes(r["kept"]).decode()) for r in remove_repeated_passages(docs, 30).collect()}
    assert got == expected(rows, 30)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_shared_passage_with_changed_words(spark):
    first = "The ship left the harbour at dawn. Nobody on the pier saw it go. The crew was small but well trained. It rained. Thank you."
    later = 'The ship left the harbour at dawn." Nobody on the quay saw it go. The crew was small but well trained.*** It snowed. Thank you.'
    docs = spark.createDataFrame([(1, first), (2, later)], "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_passages(docs).collect()}
    assert kept == {1: first, 2: " Nobody on the quay saw it go. It snowed. Thank you."}


def test_scripts_without_spaces_between_words(spark):
    thai = "เด็ก ๆ ให้อาหารเป็ดที่ริมทะเลสาบในสวนสาธารณะ"
    texts = ["孩子们在湖边喂鸭子和天鹅。今天下雨。谢谢大家。", "“孩子们在湖边喂鸭子和天鹅。”昨天下雨。谢谢大家。", thai, f"สวัสดี\n{thai}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_passages(docs).collect()}
    assert kept == {0: texts[0], 1: "昨天下雨。谢谢大家。", 2: thai, 3: "สวัสดี\n"}


def test_rows_compared_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)

    def rows(texts):
        docs = spark.createDataFrame([(i, " ".join(f"Sentence {i} {j}." for j in range(40))) for i in range(texts)], "doc_id long, text string")
        return map_batches(blocks.pack_texts(docs), block_digests, DIGEST).count()

    assert rows(200) == 2 * rows(100) == 8000

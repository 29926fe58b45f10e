import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.token_counts import GROUP_WORDS, count_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no vocabulary")
SCHEMA = "doc_id long, text string, edits array<struct<start:long,length:long,text:string>>, n_tokens string"


def edited(text, edits):
    for start, length, new in edits:
        text = text[:start] + new + text[start + length :]
    return text


def test_counts_equal_encoding_the_edited_text(spark):
    rng = random.Random(9)
    piece = lambda n: "".join(rng.choice(["ab", "'", "s", "'re", " ", "  ", "\n", "12", "é", ".", "!!", "the ", "<|endoftext|>"]) for _ in range(n))
    rows = []
    for i in range(150):
        text = piece(rng.choice([0, 3, 40, 900]))
        edits = [(rng.randrange(len(text) + 1), rng.choice([0, 0, 1, 5, 300]), piece(rng.choice([0, 0, 1, 2, 30]))) for _ in range(rng.randrange(12))]
        rows.append((i, text, edits, "taken"))
    rows.append((150, "a" * 30_000, [(15_000, 0, " "), (15_000, 1, "")], None))
    rows.append((151, "long text " * 20_000, [(70_000, 3, "x")], None))
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    got = {r["doc_id"]: r for r in count_tokens(spark.createDataFrame(rows, SCHEMA), TOKENIZER).collect()}
    for i, text, edits, _ in rows:
        assert (got[i]["n_tokens_before"], got[i]["n_tokens"]) == (size(text), size(edited(text, edits)))
    assert got[151]["n_encoded"] < 1000


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, None, [(5, 5, "ab")], None), (3, "a b", [None, (None, None, None), (99, 9, " c"), (-4, 1, "")], None), (3, "a b", [], None)]
    counts = sorted((r["doc_id"], r["n_tokens_before"], r["n_tokens"]) for r in count_tokens(spark.createDataFrame(rows, SCHEMA), TOKENIZER).collect())
    assert counts == [(1, 0, 0), (2, 0, 1), (3, 2, 2), (3, 2, 2)]
    assert count_tokens(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_edits_near_every_group_boundary(spark):
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rows = []
    for tail in ("'rx a", "'lx a", "'s a", "   a", " \n a", "!'vx", "'' ll"):
        text = " a" * (GROUP_WORDS - 1) + tail + " b" * GROUP_WORDS
        for start in range(2 * GROUP_WORDS - 4, 2 * GROUP_WORDS + 6):
            rows += [(len(rows) + i, text, [(start, length, new), (start, 1, "")], None) for i, (length, new) in enumerate([(1, "e"), (1, "l"), (0, "'"), (1, " "), (2, "")])]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(spark.createDataFrame(rows, SCHEMA), TOKENIZER).collect()}
    assert got == {i: size(edited(text, edits)) for i, text, edits, _ in rows}


def test_kept_groups_save_encoding(spark):
    text = "some words, and more of them. " * 500
    docs = spark.createDataFrame([(1, text, [(7000, 3, "x")], None), (2, None, None, None)], SCHEMA)
    first = count_tokens(docs, TOKENIZER, keep_groups=True)
    again = first.selectExpr("doc_id", "groups", "array(named_struct('start', 100L, 'length', 4L, 'text', 'new ')) as edits")
    got = {r["doc_id"]: r for r in count_tokens(again, TOKENIZER, keep_groups=True).collect()}
    library = Tokenizer.from_file(TOKENIZER)
    want = edited(text, [(7000, 3, "x"), (100, 4, "new ")])
    assert got[1]["n_tokens"] == len(library.encode(want).ids) and got[1]["n_encoded"] < 1000
    assert "".join(g["text"] for g in got[1]["groups"]) == want and got[2]["n_tokens"] == len(library.encode("new ").ids)

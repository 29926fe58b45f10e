import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import SIMPLE_PATTERN, UNUSUAL, WORD_PATTERN, decode_ids, encode_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no vocabulary")


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "<|endoftext|> a<|endoftext|>\n b", "a" * 20_000, "ab" * 5000, " \x1c\x85\n\n x", "don't I'LL 12,5 €"]
    texts += ["".join(chr(c) for c in range(a, a + 64)) for a in range(0, 0x3000, 64)]
    texts += ["".join(rng.choice("aeshtn ") for _ in range(500)) for _ in range(100)]
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = decode_ids(encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, TOKENIZER), TOKENIZER).count() == 0


def test_simple_pattern_splits_usual_characters_alike():
    usual = [chr(c) for c in range(0x3000) if not UNUSUAL.search(chr(c))]
    assert len(usual) > 600
    text = "".join(f"{c}{c} {c}a 1{c}\n{c}'s  " for c in usual)
    assert SIMPLE_PATTERN.findall(text) == regex.findall(WORD_PATTERN, text)

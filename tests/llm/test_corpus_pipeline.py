import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_unknown_languages_and_gibberish_are_dropped(spark, sf_small):
    known = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    # The last text is made up for the test: random letters.
    texts = [
        "Lapset ruokkivat sorsia järven rannalla, ja sitten alkoi sataa kovasti ja kaikki juoksivat kotiin.",
        "Дети кормили уток у озера, а потом пошёл сильный дождь и все побежали домой.",
        "孩子们在湖边喂鸭子和天鹅，后来下起了大雨，大家都跑回家了。",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)),
    ]
    foreign = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(texts)], known.schema)
    kept = corpus_pipeline.known_language(spark, known.union(foreign), sf_small)
    assert kept.columns == known.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in known.where("text rlike '\\\\p{L}'").collect()}


def test_benchmark_passages_are_cut_from_long_documents(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("size(split(text, ' ')) between 20 and 60").orderBy("item_id").first()["text"]
    own = " ".join(f"word{i}" for i in range(2000))
    rows = [(1, f"{own} {item} end", 0), (2, own, len(own)), (3, item, len(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: r for r in corpus_pipeline.without_benchmark_text(spark, docs, sf_small).collect()}
    assert sorted(kept) == [1, 2] and kept[2]["text"] == own
    assert kept[1]["text"].startswith(own) and kept[1]["text"].endswith(" end")
    assert kept[1]["n_chars"] == len(kept[1]["text"]) < len(own) + 10


NAMES = ["score", "fit", "lang_pred", "n_words", "overlaps", "overlap_items", "others", "kept", "digest", "class_id", "token_ids", "run"]


def test_all_stages_keep_columns_of_any_name(spark, sf_small, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    known = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang").where("text is not null").limit(80).collect()
    rows = [tuple(r) for r in known] + [(-1, None, None), (-2, "", "en"), (-3, known[0]["text"], "en"), (known[1]["doc_id"], known[1]["text"], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in NAMES))
    texts = {r[0]: r[1] for r in rows}
    for table in (docs, docs.limit(0)):
        for _, step in corpus_pipeline.STAGES:
            before, table = table, step(spark, table, sf_small)
            kept = table.collect()
            if "token_ids" in table.columns and "score" not in table.columns:
                assert all(r["lossless"] for r in kept) and len(kept) == before.count()
                break
            assert table.columns == docs.columns
            assert all(r[n] == f"{n} {r['doc_id']}" for r in kept for n in NAMES)
            assert {r["doc_id"] for r in kept} <= set(texts) - {-1, -2}
            table = spark.createDataFrame(kept, docs.schema)

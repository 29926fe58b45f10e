from pyspark.sql import functions as F

from ledgerlens.llm.language import document_languages_job, identify, train


def test_held_out_accuracy(spark, sf_small):
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = document_languages_job(spark, sf_small).where("held_out").join(truth, "doc_id")
    right, total, low, high = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 100 and right > 0.98 and 0 <= low <= high <= 1


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat sat", "en"), ("die Katze saß", "de"), (None, "en"), ("x", None), ("", "de")], "text string, lang string")
    model = train(labelled)
    assert model.languages == ["de", "en"]
    texts = [None, "", "123 --- 45", "the cat", "THE CAT", "Die Katze " * 20_000, "the cat"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert [rows[i] for i in (0, 1, 2)] == [("und", 0.0)] * 3
    assert rows[3][0] == "en" and rows[3] == rows[4] == rows[6] and rows[5][0] == "de"
    assert identify(docs.limit(0), model).count() == 0
    unlearned = identify(docs, train(labelled.limit(0)))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}

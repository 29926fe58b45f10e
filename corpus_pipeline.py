"""Prepare a text corpus: known language, no copies, no near-duplicates, no benchmark text, encoded as tokens.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with all their columns; the last one returns tokens. :func:`run` writes
each stage's result before the next one reads it.

Documents need ``doc_id`` and ``text``; columns of any other name pass through as
they are. NULL and empty texts have no known language, so the first stage drops
them. Rows that repeat a ``doc_id`` are one document for the second and third stage.
Every stage returns an empty table for an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontaminate, exact_dedup, language, near_duplicates
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

#: Clean texts are seldom below -2, texts in unrelated languages and random letters nearly always below -2.5.
MIN_LANGUAGE_FIT = -2.5


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and the whole of the other columns in one, so that no result of an operator replaces any."""
    return docs.select("doc_id", "text", F.struct("doc_id", *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def put_back(found: DataFrame, columns: list[str]) -> DataFrame:
    """Undo :func:`set_apart`."""
    return found.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those far less like their most likely language than its labelled texts.

    Texts with ``lang`` are the labelled ones; without any, no language is known and no document stays.
    """
    found = language.identify(set_apart(docs), language.train(docs))
    return put_back(found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("fit") >= MIN_LANGUAGE_FIT)), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the one with the smallest id."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near-duplicates keep the one with the smallest id."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more, and cut their passages from the others.

    Where something was cut, ``n_chars`` becomes the length of what is left, if there is such a column.
    """
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    clean = decontaminate.cut_overlaps(decontaminate.find_overlaps(set_apart(docs), items).where(~decontaminate.contaminated()))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("overlaps") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        clean = clean.withColumn("others", F.col("others").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return put_back(clean, docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text; with ``lang`` and ``source`` where there are any."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = [c for c in ("lang", "source") if c in docs.columns]
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", *labels, "text"), path), path)
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", *labels, "token_ids", F.size("token_ids").alias("n_tokens"), lossless.alias("lossless"))


STAGES = [
    ("known language", known_language),
    ("exact copies", without_copies),
    ("near-duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    run_dir = new_run_dir(spark, "corpus-pipeline")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"{run_dir}/{number}")
    return docs

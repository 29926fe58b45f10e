"""Exact deduplication with streaming state that never expires.

Documents arrive as a stream of digests. For each digest the state store, kept
on disk by RocksDB, holds the smallest document id, where its content lies and
how many documents share it. A digest that several documents share is only a
hit: their whole texts are compared before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

#: State on local disk, backed up in the checkpoint; no disk is set aside ahead, as many partitions hold little state.
#: Stores are closed after each batch, or their memory would be missing in what runs next.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as lower-case hex."""
    return F.sha2(text, 256)


def track_digests(arrivals: DataFrame, checkpoint: str, updates: str) -> None:
    """Feed a stream of (digest, doc_id, locator) through the state until all that has arrived is read.

    Each micro-batch writes the digests that it touched to ``updates``; of the
    rows of a digest the one with the largest ``group_size`` is current. The
    next call with the same ``checkpoint`` goes on where this one ended.
    Copies are combined before the shuffle, so a very common text costs its
    partition one row for each task.
    """
    state = arrivals.groupBy("digest").agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("group_size"))
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{updates}/batch={batch}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """For every document the copy that stays: (doc_id, keep_id, group_size, kept, digest, keep_file).

    Texts are copies if they are equal after :func:`normal_text`; of these the
    one with the smallest ``doc_id`` stays. NULL and empty texts are copies of
    each other. Rows that repeat a ``doc_id`` count as copies too, and share
    the answer. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "exact-dedup")
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("text"))
    digests = stage(texts.select(digest(F.col("text")).alias("digest"), "doc_id", F.input_file_name().alias("locator")), f"{run_dir}/digests")
    track_digests(spark.readStream.schema(digests.schema).parquet(f"{run_dir}/digests"), f"{run_dir}/state", f"{run_dir}/updates")
    latest = F.max(F.struct("group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.locator").alias("keep_file")))
    groups = stage(spark.read.parquet(f"{run_dir}/updates").groupBy("digest").agg(latest.alias("g")).select("digest", "g.*"), f"{run_dir}/groups")

    hits = digests.join(groups.where("group_size > 1"), "digest").select("doc_id", "digest").distinct()
    whole = texts.join(hits, "doc_id")
    differing = whole.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest")
    differing = stage(differing, f"{run_dir}/differing")
    if differing.isEmpty():
        found = digests.drop("locator").join(groups, "digest")
    else:
        mixed = whole.join(differing, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = mixed.join(by_text, ["digest", "text"]).select("doc_id", "digest", "group_size", "keep_id")
        files = digests.groupBy(F.col("doc_id").alias("keep_id")).agg(F.min("locator").alias("keep_file"))
        same = digests.drop("locator").join(groups, "digest").join(differing, "digest", "left_anti")
        found = same.unionByName(apart.join(files, "keep_id"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest", "keep_file")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that :func:`find_copies` drops."""
    return docs.join(find_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and the size of its group of copies."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return find_copies(docs).withColumnRenamed("digest", "text_sha256")

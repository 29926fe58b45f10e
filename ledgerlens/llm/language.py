"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerlens.llm.text import extend, map_batches, text_chunks
from ledgerlens.sources.tables import table_path

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
#: So many usual n-grams are added to each text when its fit is measured, as short texts vary more.
USUAL_GRAMS = 50

_folded: list[np.ndarray] = []


def folded_points() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    if not _folded:
        table = np.full(0x110000, 32, np.uint32)
        for point in range(0x110000):
            c = chr(point)
            if c.isalpha():
                low = c.lower()
                table[point] = ord(low) if len(low) == 1 else point
        _folded.append(table)
    return _folded[0]


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Hashed character n-grams of a run of texts.

    Returns where each text starts in characters, whether it has a letter, and
    for each order the bucket of the n-gram at each character. An n-gram that
    would leave its text is in bucket ``BUCKETS``.
    """
    points = folded_points()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = lead[offsets]
    letters = np.concatenate([[0], np.cumsum(points != 32)])[starts]

    def buckets() -> Iterator[np.ndarray]:
        h = np.zeros(len(points), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            h *= np.uint32(0x01000193)
            h[: len(h) - order + 1] += points[order - 1 :] + np.uint32(order)
            if order in ORDERS:
                b = ((h * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
                for back in range(1, order):
                    ends = starts[1:] - back
                    b[ends[ends >= starts[:-1]]] = BUCKETS
                yield b

    return starts, np.diff(letters) > 0, buckets()


@dataclass
class LanguageModel:
    """Languages, the log-probability of each bucket in each of them (and 0 for no n-gram), and its mean over their own texts."""

    languages: list[str]
    prior: np.ndarray
    log_prob: np.ndarray
    usual: np.ndarray


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model to all rows of ``labelled`` (text, lang); rows that lack either don't count.

    Counts are summed on the executors; the driver gets one row for each
    language and bucket, ``BUCKETS`` for each language at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, data, offsets in text_chunks(batch.column(0)):
                own = langs[first : first + len(offsets) - 1]
                starts, _, buckets = grams(data, offsets)
                for b in buckets:
                    for lang in set(own):
                        total = counts.setdefault(lang, np.zeros(BUCKETS + 2, np.int64))
                        total[:-1] += np.bincount(b[np.repeat(own == lang, np.diff(starts))], minlength=BUCKETS + 1)
                for lang in own:
                    counts[lang][-1] += 1
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "bucket", "n"])

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    summed = map_batches(usable, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = summed.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS + 2))
    row = {name: i for i, name in enumerate(languages)}
    counts[[row[n] for n in names], summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    likely = counts[:, :BUCKETS] + smoothing
    log_prob = np.zeros((len(languages), BUCKETS + 1), np.float32)
    log_prob[:, :BUCKETS] = np.log(likely / likely.sum(axis=1, keepdims=True))
    seen = counts[:, :BUCKETS]
    usual = (seen * log_prob[:, :BUCKETS]).sum(axis=1) / np.maximum(1, seen.sum(axis=1))
    return LanguageModel(languages, np.log(counts[:, -1] / max(1, counts[:, -1].sum())), log_prob, usual)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, the model's probability of that language, and ``fit``.

    ``score`` compares the known languages with each other, so a long text in
    another language has a score near 1 too. ``fit`` tells it apart: the mean
    log-probability of the text's n-grams, less that of the labelled texts of
    ``lang_pred``. It is near 0 for ordinary texts and far below for others.

    A text that is NULL, empty or without a letter is ``und`` with score and fit
    0, and so is every text if the model knows no language. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def results(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        names, scores, fits = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts))
        for first, data, offsets in text_chunks(texts) if known.languages else ():
            starts, lettered, buckets = grams(data, offsets)
            total = np.repeat(known.prior[:, None], len(offsets) - 1, axis=1)
            sums = np.zeros(starts[-1] + 1)
            for b in buckets:
                for i, log_prob in enumerate(known.log_prob):
                    np.cumsum(log_prob[b], dtype=np.float64, out=sums[1:])
                    total[i] += np.diff(sums[starts])
            best = total.argmax(axis=0)
            own = slice(first, first + len(best))
            names[own] = np.where(lettered, np.array(known.languages, object)[best], UNDETERMINED)
            scores[own] = np.where(lettered, 1 / np.exp(total - total.max(axis=0)).sum(axis=0), 0)
            n_grams = sum(np.maximum(np.diff(starts) - order + 1, 0) for order in ORDERS)
            excess = total.max(axis=0) - known.prior[best] - n_grams * known.usual[best]
            fits[own] = np.where(lettered, excess / (n_grams + USUAL_GRAMS), 0)
        return [pa.array(names, pa.string()), pa.array(scores), pa.array(fits)]

    return extend(docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("fit", DoubleType())], results)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text", "fit")

"""Remove repeated passages by hashing sentences and lines.

A text is cut into units at line breaks and at the ends of sentences, which are
``.``, ``!`` and ``?`` unless a letter or digit follows, and the full stops of
scripts without spaces after them. Units with the same words are equal, whatever
their case, spacing and punctuation.
Of equal units the first one stays, by document id and place in the text. The
others are removed where they follow each other for ``min_bytes`` bytes of words
or more, so that short phrases that everybody writes stay. Bytes measure texts
with and without spaces between words alike.

Texts are packed into blocks. Each block sends one row for each of its distinct
digests, so the rows that are compared grow in step with the texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import CUT, pack_texts, removed_bytes, texts_of, without
from ledgerlens.llm.text import BASE, BASE_INVERSE, IS_WORD, Words, map_batches, mix, powers
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

MIN_BYTES = 24
#: Stands for a full stop that ends a sentence whatever follows.
FULL_STOP = 0x1E
IS_STOP = np.isin(np.arange(256), list(b".!?"))
#: Marks that stay with the sentence they follow.
CLOSES = IS_STOP | np.isin(np.arange(256), [FULL_STOP, *b"\"')]}*_"])
#: ASCII stand-ins for spaces and punctuation beyond ASCII, by code point; 0 for other characters.
STAND_INS = np.zeros(0x10000, np.uint8)
for _point in range(0x80, 0x10000):
    _kind = unicodedata.category(chr(_point))
    if _kind[0] in "PZ":
        STAND_INS[_point] = ord(")" if _kind in ("Pe", "Pf") else "," if _kind[0] == "P" else " ")
STAND_INS[[ord(c) for c in "。！？｡।॥؟۔።။។"]] = FULL_STOP
#: A digest's ``number`` among those of its block, and the smallest document of the block that has it.
DIGEST = "low long, high long, doc_id long, block long, number int"


def with_ascii_marks(data: np.ndarray) -> np.ndarray:
    """The same bytes with every byte of non-ASCII spaces and punctuation replaced by its stand-in."""
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    if not len(lead):
        return data
    wide = data[lead] >= 0xE0
    point = data[lead].astype(np.int32) & np.where(wide, 0x0F, 0x1F)
    point = point << 6 | data[lead + 1] & 0x3F
    point[wide] = point[wide] << 6 | data[lead[wide] + 2] & 0x3F
    mark = STAND_INS[point]
    data = data.copy()
    for i, some in enumerate((mark > 0, mark > 0, (mark > 0) & wide)):
        data[lead[some] + i] = mark[some]
    return data


class Units:
    """Sentences and lines of a block: byte ``start``, ``text`` they lie in, ``size`` of their words in bytes, 128-bit ``digest``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = with_ascii_marks(data)
        words = Words(data, offsets)
        after = np.append(data[1:], np.uint8(32))
        stop = np.flatnonzero(IS_STOP[data] & ~IS_WORD[after] | (data == FULL_STOP)) + 1
        closed = np.union1d(offsets, np.flatnonzero(CLOSES[data] & ~CLOSES[after]) + 1)
        bounds = np.unique(np.concatenate([offsets[:-1], closed[np.searchsorted(closed, stop)], np.flatnonzero(data == 10) + 1]))
        first = np.searchsorted(words.start, np.append(bounds, len(data)))
        full = np.diff(first) > 0
        self.start, begin = bounds[full], first[:-1][full]
        end = np.append(begin[1:], len(words.start))
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        sizes = np.append(0, np.cumsum(words.end - words.start))
        self.size = sizes[end] - sizes[begin]
        self.digest = []
        for salt in (0, 1):
            sums = np.zeros(len(words.hash) + 1, np.uint64)
            np.cumsum(mix(words.hash + np.uint64(salt)) * powers(BASE, len(words.hash)), out=sums[1:])
            self.digest.append(mix((sums[end] - sums[begin]) * powers(BASE_INVERSE, len(sums))[begin]))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """A unit of each distinct digest, and the number of each unit's digest among them."""
        low, high = self.digest
        order = np.lexsort((high, low))
        new = np.ones(len(order), bool)
        new[1:] = (low[order[1:]] != low[order[:-1]]) | (high[order[1:]] != high[order[:-1]])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return order[new], number


def ranked(units: Units, ids: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest document of each distinct digest, and the unit that comes first."""
    order = np.lexsort((np.arange(len(number)), ids[units.text], number))
    starts = np.searchsorted(number[order], np.arange(number.max() + 1 if len(number) else 0))
    return ids[units.text[order[starts]]], order[starts]


def block_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct digests of each block, as ``DIGEST``."""
    for batch in batches:
        for row in batch.to_pylist():
            data, offsets, ids = texts_of(row)
            units = Units(data, offsets)
            sample, number = units.distinct()
            least, _ = ranked(units, ids, number)
            digests = [d[sample].view(np.int64) for d in units.digest]
            columns = [*digests, least, np.full(len(sample), row["key"]), np.arange(len(sample), dtype=np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["low", "high", "doc_id", "block", "number"])


def cut_repeated(min_bytes: int):
    """Each block removes runs of units that come first elsewhere; ``elsewhere`` has the numbers of their digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, offsets, ids = texts_of(row)
                gone = np.zeros(len(data), bool)
                units = Units(data, offsets)
                if len(units.start):
                    _, number = units.distinct()
                    _, first = ranked(units, ids, number)
                    here = np.ones(len(first), bool)
                    here[np.array(row["elsewhere"] or [], np.int64)] = False
                    repeated = np.ones(len(number), bool)
                    repeated[first[here]] = False
                    new = np.ones(len(number), bool)
                    new[1:] = (repeated[1:] != repeated[:-1]) | (units.text[1:] != units.text[:-1])
                    stretch = np.cumsum(new) - 1
                    long = np.bincount(stretch, units.size)[stretch] >= min_bytes
                    ends = np.where(np.append(units.text[1:] != units.text[:-1], True), offsets[units.text + 1], np.append(units.start[1:], len(data)))
                    change = np.zeros(len(data) + 1, np.int32)
                    cut = repeated & long
                    np.add.at(change, units.start[cut], 1)
                    np.add.at(change, ends[cut], -1)
                    gone = np.cumsum(change[:-1]) > 0
                yield without(data, offsets, ids, gone)

    return run


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every document.

    ``removed`` lists the spans in the original UTF-8 bytes, ``kept`` holds the
    other bytes, which are whole units and so valid text. Repeats inside one
    document count too. A NULL text is empty. Only ``doc_id`` and ``text`` are
    read.
    """
    run_dir = new_run_dir(docs.sparkSession, "repeated-passages")
    texts = stage(pack_texts(docs), f"{run_dir}/texts")
    # Of a digest's rows, one a block at most, all but the first name a block that repeats it.
    place = F.row_number().over(Window.partitionBy("low", "high").orderBy("doc_id", "block"))
    later = map_batches(texts, block_digests, DIGEST).withColumn("place", place).where("place > 1")
    elsewhere = later.groupBy(F.col("block").alias("key")).agg(F.collect_list("number").alias("elsewhere"))
    return map_batches(texts.join(elsewhere, "key", "left").select("key", "a", "b", "c", "elsewhere"), cut_repeated(min_bytes), CUT)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that come earlier: what was removed where, and the remaining text."""
    cut = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", removed_bytes().alias("n_removed"), "removed", F.decode("kept", "UTF-8").alias("text"))

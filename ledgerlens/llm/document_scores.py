"""Score documents by the difference of two language models' losses.

Two bigram models over words and punctuation, with the same vocabulary and
smoothing, are counted: the background model from all documents, the target
model from those given as good examples. A document scores by how many bits a word the target model saves over
the background model. What a document says itself doesn't count for it: its own
words are taken out of both models first. Words that others hardly use are scored as
one shared unknown word, as likely as all rare words of a model together.

Counts cover all documents and are spread over buckets by hash. Blocks of texts
get back only counts to which other blocks added something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import MESSAGE, deliver, message, pack_texts, received, texts_of, unpack
from ledgerlens.llm.text import WORDS_AND_MARKS, Words, map_batches, sorted_groups
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

#: Weight of the word model in the bigram model, in occurrences of the word before.
BACKOFF = 4.0
#: How often other documents must have a word for it to be in the vocabulary; rarer ones are the unknown word.
MIN_COUNT = 3
TEXTS, TARGETS, COUNTS, TOTALS, SUMS = range(5)
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


class Grams:
    """Distinct words and word pairs of a block, by bucket, and how often its documents and its good examples have them.

    ``word`` and ``pair`` give the entry of each word of the block, and of the
    pair that it ends (-1 at the start of a text). Hashes have 48 bits; the
    lowest one is set for pairs.
    """

    def __init__(self, kinds: dict[int, list[dict]], buckets: int):
        data, offsets, self.ids = texts_of(kinds[TEXTS][0])
        words = Words(data, offsets, WORDS_AND_MARKS)
        self.first = words.first
        targets = np.concatenate([np.zeros(0, np.int64), *(unpack(r["a"], np.int64) for r in kinds[TARGETS])])
        self.good = np.isin(self.ids, targets)
        self.text = np.repeat(np.arange(len(self.ids)), np.diff(words.first))
        pairs, whole = words.grams(2)
        single = (words.hash >> np.uint64(16)) & ~np.uint64(1)
        double = (pairs[whole] >> np.uint64(16)) | np.uint64(1)
        both = np.concatenate([single, double])
        order = np.lexsort((both, both % np.uint64(buckets)))
        new = np.ones(len(order), bool)
        new[1:] = both[order[1:]] != both[order[:-1]]
        self.hashes = both[order[new]]
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        self.word = entry[: len(single)]
        self.pair = np.full(len(single), -1)
        self.pair[1:][whole] = entry[len(single) :]
        of = np.concatenate([self.text, self.text[1:][whole]])
        self.all = np.bincount(entry, minlength=len(self.hashes))
        self.target = np.bincount(entry, self.good[of], len(self.hashes)).astype(np.int64)
        self.bounds = np.searchsorted(self.hashes % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))

    def own(self, entries: np.ndarray) -> np.ndarray:
        """How often the document of each word has that word's entry."""
        _, back, count = np.unique(self.text * (len(self.hashes) + 1) + entries, return_inverse=True, return_counts=True)
        return count[back]


def place_targets(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Tell each block which of its documents are good examples."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = unpack(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), key))], ["doc_id", "key"])

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            yield message(group.column(0)[0].as_py(), TARGETS, a=group.column(1).to_numpy().astype(np.int64))

    placed = map_batches(texts.select("key", "c"), documents, "doc_id long, key long").join(targets.select("doc_id"), "doc_id", "left_semi")
    return map_batches(placed.select("key", "doc_id").repartition("key").sortWithinPartitions("key"), tell, MESSAGE)


def send_counts(buckets: int):
    """Each block tells every bucket how often it has which words and pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, kinds in received(batches):
            grams = Grams(kinds, buckets)
            for b in np.flatnonzero(np.diff(grams.bounds)).tolist():
                part = slice(grams.bounds[b], grams.bounds[b + 1])
                low = grams.hashes[part].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                yield message(b, COUNTS, key, grams.bounds[b], a=low, b=grams.all[part].astype(np.int32), c=grams.target[part].astype(np.int32))

    return run


def add_counts(min_count: int):
    """A bucket adds up its counts, of rare words too, and answers each block where the sum is more than its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, kinds in received(batches):
            rows = kinds[COUNTS]
            parts = []
            for row in rows:
                six = np.frombuffer(row["a"], np.uint8).reshape(-1, 6)
                wide = np.zeros((len(six), 8), np.uint8)
                wide[:, :6] = six
                parts.append(wide.view(np.uint64)[:, 0])
            counts = [np.concatenate([unpack(r[c], np.int32) for r in rows]) for c in "bc"]
            hashes, entry = np.unique(np.concatenate(parts), return_inverse=True)
            sums = [np.bincount(entry, c, len(hashes)).astype(np.int64) for c in counts]
            words = (hashes & np.uint64(1)) == 0
            rare = words & (sums[0] < min_count)
            yield message(-1, SUMS, int(words.sum()), 0, a=np.array([s[of].sum() for of in (words, rare) for s in sums]))
            end = 0
            for row, part in zip(rows, parts):
                mine = slice(end, end + len(part))
                end += len(part)
                more = sums[0][entry[mine]] > counts[0][mine]
                totals = np.concatenate([s[entry[mine]][more] for s in sums])
                yield message(row["source"], TOTALS, len(part), row["first"], a=np.packbits(more), b=totals)

    return run


def score_texts(buckets: int, types: int, words: list[int], rare: list[int], backoff: float, min_count: int):
    """Each block scores its documents with the counts of all blocks.

    ``types`` is the number of distinct words, ``words`` and ``rare`` that of all words and all rare ones in both models.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, kinds in received(batches):
            grams = Grams(kinds, buckets)
            totals = [grams.all.copy(), grams.target.copy()]
            for row in kinds[TOTALS]:
                at = row["first"] + np.flatnonzero(np.unpackbits(unpack(row["a"], np.uint8), count=row["source"]))
                for total, new in zip(totals, unpack(row["b"], np.int64).reshape(2, -1)):
                    total[at] = new
            size = np.diff(grams.first)
            own_word, own_pair = grams.own(grams.word), grams.own(grams.pair)
            paired = grams.pair >= 0
            before = np.concatenate([[0], grams.word[:-1]])[: len(paired)]
            own_before = np.concatenate([[0], own_word[:-1]])[: len(paired)]
            known = totals[0][grams.word] - own_word >= min_count
            own_rare = np.diff(np.concatenate([[0], np.cumsum(totals[0][grams.word] < min_count)])[grams.first])
            losses = []
            for total, count, unknown, counts_own in zip(totals, words, rare, (np.ones(len(size), bool), grams.good)):
                minus = counts_own[grams.text]
                others = (count - counts_own * size)[grams.text] + types + 1
                single = (total[grams.word] - minus * own_word + 1) / others
                pair = np.where(paired, total[grams.pair] - minus * own_pair, 0)
                context = np.where(paired, total[before] - minus * own_before, 0)
                likely = np.where(known, (pair + backoff * single) / (context + backoff), ((unknown - counts_own * own_rare)[grams.text] + 1) / others)
                sums = np.concatenate([[0], np.cumsum(-np.log2(likely))])
                losses.append(np.diff(sums[grams.first]) / np.maximum(size, 1))
            none = size == 0
            columns = [pa.array(x, mask=none) for x in (losses[1], losses[0], losses[0] - losses[1])]
            yield pa.RecordBatch.from_arrays([pa.array(grams.ids), pa.array(size), *columns], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return run


def score_documents(docs: DataFrame, targets: DataFrame, backoff: float = BACKOFF, min_count: int = MIN_COUNT) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) for every document.

    Losses are in bits a word; ``score`` is the background model's loss less the
    target model's, so documents like the ``targets`` (doc_id) score high. Words
    that other documents have fewer than ``min_count`` times are one unknown
    word. A text without words has no losses and no score. Without targets the target
    model knows nothing. Rows that repeat a ``doc_id`` are scored one by one.
    """
    run_dir = new_run_dir(docs.sparkSession, "document-scores")
    texts = stage(pack_texts(docs), f"{run_dir}/texts")
    known = texts.union(stage(place_targets(texts, targets), f"{run_dir}/targets"))
    buckets = max(1, texts.count() // 2)
    totals = stage(map_batches(deliver(map_batches(deliver(known), send_counts(buckets), MESSAGE)), add_counts(min_count), MESSAGE), f"{run_dir}/totals")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([unpack(x, np.int64) for x in batch.column(1).to_pylist()]).reshape(-1, 4).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([sum(batch.column(0).to_pylist())]), *(pa.array([x]) for x in sums)], ["types", "all", "target", "rare", "rare_target"])

    sums = map_batches(totals.where(F.col("kind") == SUMS).select("source", "a"), add, "types long, all long, target long, rare long, rare_target long")
    types, *words = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in sums.columns)).first()
    scored = deliver(known.union(totals.where(F.col("kind") == TOTALS)))
    return map_batches(scored, score_texts(buckets, types, words[:2], words[2:], backoff, min_count), SCORES)


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good and not toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")), labels.where("quality = 1 and toxic = 0"))

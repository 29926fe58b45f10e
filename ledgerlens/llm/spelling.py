"""Group spelling variants: words that differ by one character, each rare one led to the common one.

Every edit of a word that could give another one is hashed and looked up in
Bloom filters of the vocabulary, one for each word length. Only hits are
shuffled to the vocabulary itself, where a comparison of both words removes the
false ones. Filters are built on the executors and broadcast in passes of
``PASS_BYTES`` at most, so memory stays the same when the vocabulary grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import BASE, BASE_INVERSE, map_batches, mix, powers, sorted_groups
from ledgerlens.sources.storage import new_run_dir, stage

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near one that occurs at least so many times as often.
RATIO = 10

#: A filter is a row of blocks with 8 lanes of 64 bits; a word sets one bit in each lane of its block.
LANES = 8
SLICE_BYTES = 8 << 20
PASS_BYTES = 32 << 20
#: Edits hashed at once, and words looked up by one task.
EDITS = 1 << 19
TASK_WORDS = 1 << 15

_SALTS = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, LANES, dtype=np.uint64) | np.uint64(1)
_CODE_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def letter_runs(text: Column, least: int = MIN_LENGTH) -> Column:
    """All maximal runs of ``least`` or more Latin letters in a text, with A-Z in lower case."""
    low = "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda r: F.translate(r, low.upper(), low))


def letter_codes(points: np.ndarray) -> np.ndarray:
    return mix((points.astype(np.uint64) + np.uint64(1)) * _CODE_FACTOR)


def finish(sums: np.ndarray) -> np.ndarray:
    return mix(sums) >> np.uint64(1)


def word_points(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 63-bit hash of each word, from the sum of its letters' codes times the powers of ``BASE``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = letter_codes(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(len(codes)) - np.repeat(starts[:-1], lengths)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE, int(lengths.max(initial=0)) + 1)[place], dtype=np.uint64)])
    return finish(sums[starts[1:]] - sums[starts[:-1]])


def block_words(length: int, letters: int) -> float:
    """Words that a block may hold so that all edits of a word of this length give about one false hit."""
    filled = (2 * letters * (length + 1)) ** (-1 / LANES)
    return -64 * math.log(1 - filled)


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(hashes + BASE) % np.uint64(blocks)).astype(np.int64)


def build_filter(hashes: np.ndarray, blocks: int) -> np.ndarray:
    lanes = np.zeros((blocks, LANES), np.uint64)
    at = block_of(hashes, blocks)
    for lane in range(LANES):
        np.bitwise_or.at(lanes[:, lane], at, np.uint64(1) << ((hashes * _SALTS[lane]) >> np.uint64(58)))
    return lanes


def hits(lanes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are in a filter, true ones and a few false ones."""
    at = block_of(hashes, len(lanes))
    left = np.arange(len(hashes))
    for lane in range(LANES):
        bits = lanes[at[left], lane] >> ((hashes[left] * _SALTS[lane]) >> np.uint64(58))
        left = left[(bits & np.uint64(1)) == 1]
    return left


def replacements(points: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words with one letter replaced, and the row that each comes from, in bounded runs."""
    n, length = points.shape
    power = powers(BASE, length)
    columns = max(1, EDITS // len(letters))
    step = max(1, columns // length)
    for first in range(0, n, step):
        own = points[first : first + step]
        weighed = letter_codes(own) * power
        whole = weighed.sum(axis=1, dtype=np.uint64)
        for a in range(0, length, columns):
            part = slice(a, a + columns)
            edits = (whole[:, None] - weighed[:, part])[:, :, None] + power[part, None] * letter_codes(letters)
            changed = own[:, part, None] != letters
            row = np.broadcast_to(np.arange(first, first + len(own))[:, None, None], edits.shape)
            yield finish(edits[changed]), row[changed]


def deletions(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for words with one letter deleted; of equal letters in a row only the last."""
    n, length = points.shape
    step = max(1, EDITS // length)
    for first in range(0, n, step):
        own = points[first : first + step]
        sums = np.cumsum(letter_codes(own) * powers(BASE, length), axis=1, dtype=np.uint64)
        before = np.concatenate([np.zeros((len(own), 1), np.uint64), sums[:, :-1]], axis=1)
        edits = before + (sums[:, -1:] - sums) * BASE_INVERSE
        last = np.ones(own.shape, bool)
        last[:, :-1] = own[:, 1:] != own[:, :-1]
        row = np.broadcast_to(np.arange(first, first + len(own))[:, None], edits.shape)
        yield finish(edits[last]), row[last]


def hashed(vocabulary: DataFrame) -> DataFrame:
    """Add ``length``, ``hash`` and the distinct ``letters`` of each word to (word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            lengths = pa.array(map(len, words), pa.int64())
            letters = pa.array([sorted(set(map(ord, w))) for w in words], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lengths, pa.array(word_hashes(words).view(np.int64)), letters], ["word", "n", "length", "hash", "letters"])

    return map_batches(vocabulary, run, "word string, n long, length long, hash long, letters array<int>")


@dataclass
class Shards:
    """The filters of a vocabulary: for each word length the number of the first one, how many there are, and the blocks of each."""

    first: dict[int, int]
    slices: dict[int, int]
    blocks: dict[int, int]

    @classmethod
    def plan(cls, sizes: dict[int, int], letters: int) -> Shards:
        blocks = {length: math.ceil(n / block_words(length, letters)) for length, n in sorted(sizes.items())}
        slices = {length: math.ceil(b * LANES * 8 / SLICE_BYTES) for length, b in blocks.items()}
        firsts = accumulate(slices.values(), initial=0)
        return cls(dict(zip(blocks, firsts)), slices, {length: math.ceil(b / slices[length]) for length, b in blocks.items()})

    def passes(self) -> Iterator[tuple[range, range]]:
        """The filters that are broadcast together, and the lengths of their words."""
        start, size, lengths = 0, 0, []
        for length, first in self.first.items():
            for shard in range(first, first + self.slices[length]):
                more = self.blocks[length] * LANES * 8
                if lengths and size + more > PASS_BYTES:
                    yield range(start, shard), range(lengths[0], lengths[-1] + 1)
                    start, size, lengths = shard, 0, []
                size += more
                lengths.append(length)
        if lengths:
            yield range(start, shard + 1), range(lengths[0], lengths[-1] + 1)


def build_filters(words: DataFrame, shards: Shards) -> dict[int, np.ndarray]:
    """The filters that the words (shard, length, hash) fall in; a task builds each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            lanes = build_filter(group.column(2).to_numpy().view(np.uint64), shards.blocks[group.column(1)[0].as_py()])
            yield pa.RecordBatch.from_arrays([group.column(0)[:1].combine_chunks(), pa.array([lanes.tobytes()], pa.binary())], ["shard", "lanes"])

    dealt = words.select("shard", "length", "hash").repartition("shard").sortWithinPartitions("shard")
    return {r["shard"]: np.frombuffer(r["lanes"], np.uint64).reshape(-1, LANES) for r in map_batches(dealt, run, "shard long, lanes binary").collect()}


def edits_found(words: DataFrame, filters: Broadcast, shards: Shards, letters: np.ndarray) -> DataFrame:
    """(word, n, near_hash) for every edit of a word of (word, n) that is in the filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                points = word_points(words[rows].tolist(), length)
                for target, edits in ((length, replacements(points, letters)), (length - 1, deletions(points))):
                    first, slices = shards.first.get(target, 0), shards.slices.get(target, 0)
                    held = [s for s in range(first, first + slices) if s in filters.value]
                    for hashes, row in edits if held else ():
                        for shard in held:
                            mine = np.flatnonzero(hashes % np.uint64(slices) == shard - first) if slices > 1 else np.arange(len(hashes))
                            mine = mine[hits(filters.value[shard], hashes[mine])]
                            at = pa.array(rows[row[mine]])
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(hashes[mine].view(np.int64))], ["word", "n", "near_hash"])

    return map_batches(words, run, "word string, n long, near_hash long")


def near_words(vocabulary: DataFrame, run_dir: str) -> DataFrame:
    """(word, n, near, near_n) for every two words of (word, n) that differ by one character, in both directions."""
    spark = vocabulary.sparkSession
    words = stage(hashed(vocabulary), f"{run_dir}/hashes")
    letters = np.array([r[0] for r in words.select(F.explode("letters")).distinct().collect()], np.uint32)
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    shards = Shards.plan(sizes, len(letters))
    places = spark.createDataFrame([(length, first, shards.slices[length]) for length, first in shards.first.items()], "length long, first long, slices long")
    placed = words.join(places, "length").withColumn("shard", F.col("first") + F.col("hash") % F.col("slices"))
    dealt = words.select("word", "n", "length").repartition(max(1, math.ceil(sum(sizes.values()) / TASK_WORDS)))

    found = [words.select("word", "n", F.col("hash").alias("near_hash")).limit(0)]
    for numbers, lengths in shards.passes():
        filters = spark.sparkContext.broadcast(build_filters(placed.where(F.col("shard").between(numbers[0], numbers[-1])), shards))
        probed = dealt.where(F.col("length").between(lengths[0], lengths[-1] + 1)).select("word", "n")
        found.append(stage(edits_found(probed, filters, shards, letters), f"{run_dir}/edits-{len(found)}"))
        filters.destroy()

    near = words.select(F.col("hash").alias("near_hash"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.union, found).join(near, "near_hash").where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    shorter = F.length("near") < F.length("word")
    return pairs.select(F.explode(F.when(shorter, F.array(there, back)).otherwise(F.array(there))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame, run_dir: str) -> DataFrame:
    """(word, root): where (word, form) leads in the end. Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root"))
    for number in count():
        links = stage(links, f"{run_dir}/roots-{number}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of a table with a row for each occurrence.

    Words of at least ``min_length`` characters that occur ``min_count`` times
    count; ``n`` is how often. ``n_near`` of them differ from ``word`` by one
    inserted, deleted or replaced character. ``form`` is the most frequent of
    these (of ties the first in order of code points) if it occurs at least
    ``ratio`` times as often, else NULL. ``root`` is where forms lead in the
    end, or the word itself. NULL words don't count. Only ``word`` is read.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("words need a character, and forms must be more frequent than their variants")
    run_dir = new_run_dir(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(counts.where(F.col("n") >= min_count), f"{run_dir}/vocabulary")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = near_words(vocabulary, run_dir).union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    formed = -F.col("best.less") >= ratio * F.col("n")
    forms = found.select("word", "n", "n_near", F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n"))
    forms = stage(forms, f"{run_dir}/forms")
    roots = follow_forms(forms.where("form is not null"), run_dir)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

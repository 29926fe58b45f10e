"""Find and cut benchmark passages in documents with a suffix automaton of the benchmark items.

The words of all items go into one generalised suffix automaton. Reading a
document word by word, the automaton tracks the longest stretch that ends at
the current word and occurs in an item. A stretch of ``window`` words or more
is an overlap; an item shorter than that counts when all of it occurs.

Only passages that can hold an overlap are read by the automaton: every
overlap consists of short word n-grams of the items, so a vectorised lookup of
these n-grams finds the stretches worth reading. No overlap is lost by it.

Items are taken in blocks of at most ``block_bytes``. The automaton of a block is
built once and broadcast as flat arrays, which take less than 20 times the
bytes of its items. A larger benchmark takes one pass for each block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerlens.llm.text import Words, extend, share_package, text_chunks
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

WINDOW = 13
MIN_COVERAGE = 0.05
BLOCK_BYTES = 8 << 20

SPAN = StructType(
    [
        StructField("word_start", IntegerType()),
        StructField("word_end", IntegerType()),
        StructField("byte_start", LongType()),
        StructField("byte_end", LongType()),
    ]
)


class States:
    """States of a generalised suffix automaton while items are added."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link = [0]
        self.length = [0]
        #: The state that each word of each item led to, and the item.
        self.reached: list[int] = []
        self.item: list[int] = []

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.edges.append(edges)
        self.link.append(link)
        return len(self.link) - 1

    def _redirect(self, state: int, word: int, old: int | None, new: int) -> int | None:
        """Lead ``word`` to ``new`` instead of ``old`` from ``state`` and those it links to; return the first with another target."""
        while self.edges[state].get(word) == old:
            self.edges[state][word] = new
            if not state:
                return None
            state = self.link[state]
        return state

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state``, made to hold nothing longer than the step itself."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.edges[target]), self.link[target])
        self.link[target] = clone
        self._redirect(state, word, target, clone)
        return clone

    def add(self, item: int, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.edges[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state = self._redirect(last, word, None, new)
                if state is not None:
                    self.link[new] = self._split(state, word)
                last = new
            self.reached.append(last)
            self.item.append(item)


def nearest(stops: np.ndarray, link: np.ndarray) -> np.ndarray:
    """The first state among ``stops`` from each state towards the root, itself included; else the root."""
    up = np.where(stops, np.arange(len(link), dtype=np.int32), link)
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


class Automaton:
    """Generalised suffix automaton over hashed words of ``items`` (id, text), in flat arrays."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        self.ids = [i for i, _ in items]
        words = []
        for _, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            words.append(Words(data, np.array([0, len(data)])))
        sizes = [len(w.hash) for w in words if len(w.hash)]
        #: Words in the n-grams that tell which stretches the automaton has to read.
        self.gram = min([3, window, *sizes])
        self.least = min([window, *sizes])
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.grams(self.gram)[0] for w in words)]))
        self.mask = np.zeros(1 << 20, bool)
        self.mask[self.grams & np.uint64(len(self.mask) - 1)] = True
        states = States()
        for k, w in enumerate(words):
            states.add(k, w.hash.tolist())
        self.link, self.length = np.array(states.link, np.int32), np.array(states.length, np.int32)
        # Edges lie by state, and by word within a state.
        degree = np.fromiter(map(len, states.edges), np.int64, len(self.link))
        self.first = np.concatenate([[0], np.cumsum(degree)])
        word = np.fromiter(chain.from_iterable(states.edges), np.uint64, self.first[-1])
        target = np.fromiter(chain.from_iterable(e.values() for e in states.edges), np.int32, self.first[-1])
        order = np.lexsort((word, np.repeat(np.arange(len(degree)), degree)))
        self.word, self.target = word[order], target[order]
        #: The state of the shortest words, ``window`` of them or more, that end where a state's words end.
        self.top = nearest(self.length[self.link] < window, self.link)
        #: Items of each such state, as state * number of items + item.
        reached, item = np.array(states.reached, np.int64), np.array(states.item, np.int64)
        whole = self.length[reached] >= window
        self.found = np.unique(self.top[reached[whole]].astype(np.int64) * len(items) + item[whole])
        self.short: dict[int, list[tuple[int, int]]] = {}
        for k, w in enumerate(words):
            if 0 < len(w.hash) < window:
                state = 0
                for x in w.hash.tolist():
                    state = states.edges[state][x]
                self.short.setdefault(state, []).append((len(w.hash), k))
        #: The nearest state towards the root that completes a short item, or the root.
        self.completes = nearest(np.isin(np.arange(len(self.link)), list(self.short)), self.link)

    def stretches(self, words: Words) -> list[tuple[int, int]]:
        """Ranges of words that can hold an overlap, each within one text."""
        grams, whole = words.grams(self.gram)
        hit = self.mask[grams & np.uint64(len(self.mask) - 1)] & whole
        at = np.flatnonzero(hit)
        if not len(at) or not len(self.grams):
            return []
        near = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        at = at[self.grams[near] == grams[at]]
        if not len(at):
            return []
        texts = np.searchsorted(words.first, at, "right")
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(texts) > 0)) + 1
        begins, ends = at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]] + self.gram
        long = ends - begins >= self.least
        return list(zip(begins[long].tolist(), ends[long].tolist(), strict=True))

    def read(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Overlaps in a stretch as (start, end) of words, and the items that they occur in."""
        arrays = (self.link, self.length, self.first, self.word, self.target, self.top, self.completes)
        link, length, first, edge, target, top, completes = (x.data for x in arrays)
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        tops: set[int] = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            while True:
                at = bisect_left(edge, word, first[state], first[state + 1])
                known = at < first[state + 1] and edge[at] == word
                if known or not state:
                    break
                state = link[state]
                matched = length[state]
            if not known:
                continue
            state = target[at]
            matched += 1
            if matched >= self.window:
                tops.add(top[state])
                append_span(spans, end - matched, end)
            at = completes[state]
            while at:
                for size, item in self.short[at]:
                    if size <= matched:
                        found.add(item)
                        append_span(spans, end - size, end)
                at = completes[link[at]]
        count = len(self.ids)
        for state in tops:
            begin, end = np.searchsorted(self.found, [state * count, (state + 1) * count])
            found.update((self.found[begin:end] % count).tolist())
        return spans, found


def append_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last, joined to those it touches."""
    while spans and start <= spans[-1][1]:
        before = spans.pop()
        start, end = min(start, before[0]), max(end, before[1])
    spans.append((start, end))


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of at most ``block_bytes`` of text (or one item)."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    for item, text in rows.toLocalIterator():
        if block and size + len(text.encode()) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text.encode())
    yield block


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``overlaps`` and ``overlap_items`` to documents.

    ``overlaps`` lists the maximal spans of words that lie in occurrences of a
    window of an item, as word and UTF-8 byte positions in the text.
    ``overlap_items`` lists the ids of these items, as strings, once each and
    in order. Words are case-folded for A-Z. A NULL text has no words; an item
    without words never occurs; an item without an id marks spans but isn't
    listed. Repeated rows each get their result.
    """
    spark = docs.sparkSession
    fields = [StructField("n_words", LongType()), StructField("overlaps", ArrayType(SPAN)), StructField("overlap_items", ArrayType(StringType()))]
    run_dir, done = None, None
    for number, block in enumerate(item_blocks(items, block_bytes)):
        if done is not None:
            run_dir = run_dir or new_run_dir(spark, "overlaps")
            docs = stage(done.withColumnsRenamed({"overlaps": "_overlaps", "overlap_items": "_overlap_items"}), f"{run_dir}/{number}")
        done = extend(docs, fields, _search(spark, block, window))
        if number:
            done = done.withColumns(
                {
                    "overlaps": merged(F.concat("_overlaps", "overlaps")),
                    "overlap_items": F.array_sort(F.array_union("_overlap_items", "overlap_items")),
                }
            ).drop("_overlaps", "_overlap_items")
    return done


def _search(spark: SparkSession, block: list[tuple[str | None, str]], window: int):
    share_package(spark)
    shared = spark.sparkContext.broadcast(Automaton(block, window))

    def results(texts: pa.Array) -> list[pa.Array]:
        automaton = shared.value
        counts = np.zeros(len(texts), np.int64)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[int]] = [set() for _ in range(len(texts))]
        for first, data, offsets in text_chunks(texts):
            words = Words(data, offsets)
            counts[first : first + len(offsets) - 1] = np.diff(words.first)
            hits: dict[int, list[tuple[int, int]]] = {}
            for begin, end in automaton.stretches(words):
                row = int(np.searchsorted(words.first, begin, "right")) - 1
                found, of = automaton.read(words.hash[begin:end].tolist())
                for a, b in found:
                    append_span(hits.setdefault(row, []), begin + a, begin + b)
                items[first + row] |= of
            for row, found in hits.items():
                spans[first + row] = [
                    {
                        "word_start": a - int(words.first[row]),
                        "word_end": b - int(words.first[row]),
                        "byte_start": int(words.start[a] - offsets[row]),
                        "byte_end": int(words.end[b - 1] - offsets[row]),
                    }
                    for a, b in found
                ]
        names = [sorted({automaton.ids[i] for i in x} - {None}) for x in items]
        kind = pa.list_(pa.struct([("word_start", pa.int32()), ("word_end", pa.int32()), ("byte_start", pa.int64()), ("byte_end", pa.int64())]))
        return [pa.array(counts), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))]

    return results


def merged(spans: Column) -> Column:
    """Spans in order, those that touch or overlap joined to one."""

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(
            last["word_start"].alias("word_start"),
            F.greatest(last["word_end"], span["word_end"]).alias("word_end"),
            last["byte_start"].alias("byte_start"),
            F.greatest(last["byte_end"], span["byte_end"]).alias("byte_end"),
        )
        touches = (F.size(done) > 0) & (span["word_start"] <= F.try_element_at(done, F.lit(-1))["word_end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(ArrayType(SPAN)), join)


def hit_words(spans: Column) -> Column:
    """Number of words in spans that don't overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word_start"])


def contaminated(min_coverage: float = MIN_COVERAGE) -> Column:
    """Whether overlaps cover at least ``min_coverage`` of a document's words."""
    hit = hit_words(F.col("overlaps"))
    return (hit > 0) & (hit >= F.lit(min_coverage).cast("decimal(9,6)") * F.col("n_words"))


def cut_overlaps(docs: DataFrame) -> DataFrame:
    """Remove the bytes of all ``overlaps`` from the texts."""

    def results(batch: pa.Array) -> list[pa.Array]:
        out = []
        for row in batch.to_pylist():
            data, end = (row["text"] or "").encode(), 0
            parts = []
            for span in row["overlaps"]:
                parts.append(data[end : span["byte_start"]])
                end = span["byte_end"]
            out.append(None if row["text"] is None else (b"".join(parts) + data[end:]).decode())
        return [pa.array(out, pa.string())]

    packed = docs.withColumn("_row", F.struct("text", "overlaps")).drop("text")
    return extend(packed, [StructField("text", StringType())], results, "_row", keep_text=False).select(*docs.columns)


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark: words hit, items found, and whether it is contaminated."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).drop("text")
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("overlaps")).alias("n_hit"),
        F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap_items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "overlaps",
    )

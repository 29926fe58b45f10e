"""Texts as byte arrays: row-wise Arrow mapping, word boundaries and rolling hashes in numpy."""

from __future__ import annotations

import ctypes
import gc
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

import ledgerlens

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 0xFFFF

_RNG = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

_points = np.arange(256)
IS_WORD = (_points >= 0x80) | ((_points >= 0x30) & (_points <= 0x39)) | ((_points | 0x20) >= 0x61) & ((_points | 0x20) <= 0x7A)
#: 1 for bytes of words, 2 for punctuation, 0 for white space and control characters.
WORDS_AND_MARKS = np.where(IS_WORD, 1, np.where((_points > 0x20) & (_points < 0x7F), 2, 0)).astype(np.uint8)
LOWER = np.where((_points >= 0x41) & (_points <= 0x5A), _points + 32, _points).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once for each Spark context."""
    context = spark.sparkContext
    if getattr(context, "_shares_ledgerlens", False):
        return
    source = Path(ledgerlens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="ledgerlens-code-")) / "ledgerlens.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for file in sorted(source.rglob("*.py")):
            bundle.write(file, file.relative_to(source.parent))
    context.addPyFile(str(archive))
    context._shares_ledgerlens = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    got = _powers.get(int(base))
    if got is None or len(got) < n:
        got = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        got[0] = 1
        np.multiply.accumulate(got, out=got)
        if n <= 4 * CHUNK_BYTES:
            _powers[int(base)] = got
    return got[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into runs of at most ``CHUNK_TEXTS`` whole texts and about ``limit`` bytes.

    Yields the index of the first text, the UTF-8 bytes of the run, and the
    offsets of its texts in these bytes. A NULL text has no bytes.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def release_memory() -> None:
    """Give memory that is no longer used back to the system. Idle Python workers stay, and would keep it from the next stage."""
    _powers.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the Python workers, which free their memory after each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    share_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def extend(
    docs: DataFrame,
    fields: list[StructField],
    results: Callable[[pa.Array], list[pa.Array]],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from the text column, batch by batch, without a shuffle.

    The rows and their other columns pass through. A column of ``docs`` that
    has the name of a new one is replaced.
    """
    kept = docs.drop(*[f.name for f in fields if f.name.lower() != text.lower()])
    passed = [f for f in kept.schema.fields if keep_text or f.name.lower() != text.lower()]
    at = [f.name.lower() for f in kept.schema.fields].index(text.lower())
    index = [i for i, _ in enumerate(kept.schema.fields) if keep_text or i != at]
    names = [f.name for f in [*passed, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in index), *results(batch.column(at))], names)

    return map_batches(kept, run, StructType([*passed, *fields]))


class Words:
    """The words of a run of texts: maximal stretches of ASCII letters, digits and non-ASCII characters.

    ``start`` and ``end`` are byte positions, ``first`` holds the index of the
    first word of each text (and the number of words at the end), ``hash`` is a
    64-bit hash of each word with A-Z lower-cased. With ``WORDS_AND_MARKS`` as
    ``kinds``, stretches of punctuation count as words too.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = IS_WORD):
        n = len(data)
        kind = np.zeros(n + 2, kinds.dtype)
        kind[1:-1] = kinds[data]
        inside = kind[1:-1] > 0
        begins = inside & (kind[1:-1] != kind[:-2])
        stops = inside & (kind[1:-1] != kind[2:])
        inner = offsets[(offsets > 0) & (offsets < n)]
        begins[inner] = inside[inner]
        stops[inner - 1] = inside[inner - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, offsets)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[LOWER[data]] * powers(BASE, n), out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * powers(BASE_INVERSE, n + 1)[self.start])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words, and whether all of them lie in one text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        h = np.zeros(count, np.uint64)
        for i in range(n):
            h *= BASE
            h += self.hash[i : i + count]
        whole = np.ones(len(self.hash), bool)
        for back in range(1, n):
            ends = self.first[1:] - back
            whole[ends[ends >= self.first[:-1]]] = False
        return mix(h), whole[:count]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Groups of rows that are equal in the first ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)

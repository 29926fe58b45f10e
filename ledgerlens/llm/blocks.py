"""Blocks of texts that exchange packed arrays through Spark's shuffle.

Operators that compare all texts with each other pack documents into blocks of
a few MB. Blocks send arrays to buckets and get answers; each array travels as
one compressed value, so a shuffle moves few large rows instead of one a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_batches, sorted_groups, text_chunks

BLOCK_BYTES = 4 << 20
#: Compression of texts, which are written once and shuffled several times.
TEXT_LEVEL = 9

#: What blocks and buckets send each other. ``key`` is the receiver, ``source`` the sender.
MESSAGE = "key long, kind int, source long, first long, a binary, b binary, c binary"
TEXTS = 0

#: Documents without some of their bytes: the spans removed, and the other bytes.
CUT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def message(key: int, kind: int, source: int = 0, first: int = 0, a: np.ndarray | bytes = b"", b: np.ndarray | bytes = b"", c: np.ndarray | bytes = b"", level: int = 1) -> pa.RecordBatch:
    packed = [x if isinstance(x, bytes) else zstandard.compress(np.ascontiguousarray(x).tobytes(), level) for x in (a, b, c)]
    columns = [pa.array([int(key)]), pa.array([kind], pa.int32()), pa.array([int(source)]), pa.array([int(first)]), *(pa.array([x], pa.binary()) for x in packed)]
    return pa.RecordBatch.from_arrays(columns, ["key", "kind", "source", "first", "a", "b", "c"])


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def deliver(messages: DataFrame) -> DataFrame:
    """Bring the messages for each receiver together, in order of kind and source."""
    return messages.repartition("key").sortWithinPartitions("key", "kind", "source", "first")


def received(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[int, list[dict]]]]:
    """The messages of each receiver by kind."""
    for group in sorted_groups(batches, 1):
        kinds = defaultdict(list)
        for row in group.to_pylist():
            kinds[row["kind"]].append(row)
        yield group.column("key")[0].as_py(), kinds


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        lengths = np.concatenate([x[2] for x in held])
        return message(number, TEXTS, a=np.concatenate([x[1] for x in held]), b=np.concatenate([[0], np.cumsum(lengths)]), c=np.concatenate([x[0] for x in held]), level=TEXT_LEVEL)

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in text_chunks(batch.column(1), BLOCK_BYTES):
            if held and sum(len(x[1]) for x in held) + len(data) > BLOCK_BYTES:
                yield block()
                number, held = number + 1, []
            held.append((ids[first : first + len(offsets) - 1], data, np.diff(offsets)))
    if held:
        yield block()


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents (doc_id, text) into blocks of about ``BLOCK_BYTES`` of whole texts, one message each."""
    return map_batches(docs.select("doc_id", "text"), pack, MESSAGE)


def texts_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, offsets and document ids of a block."""
    return unpack(row["a"], np.uint8), unpack(row["b"], np.int64), unpack(row["c"], np.int64)


def without(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """The documents of a block without the bytes marked in ``gone``, as ``CUT``."""
    edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joined = inner[gone[inner] & gone[inner - 1]]
    begins = np.sort(np.concatenate([np.flatnonzero(edge > 0), joined]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge < 0), joined]))
    starts = offsets[np.searchsorted(offsets, begins, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(begins - starts), pa.array(ends - starts)], ["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
    columns = [
        pa.array(ids),
        pa.array(np.diff(offsets)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets), pa.int32()), spans),
        pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def removed_bytes() -> Column:
    """Number of bytes in the ``removed`` spans of a document."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])

"""Remove byte strings that an earlier document already has, by a distributed merge sort of suffixes.

A string of ``length`` bytes that two documents share has the same *anchor* in
both: of its substrings of half that length, the first one with the smallest
hash. So only suffixes that start at anchors are sorted, each with the bytes
before it that can belong to the string.

1. Documents are packed into blocks of a few MB.
2. Anchors whose hash occurs in one document only can't be repeated and go.
3. Each block sorts the suffixes of its other anchors and sends them as
   front-coded runs: of each suffix only what differs from the one before.
4. A loser tree merges the runs of a bucket. It keeps how much of its string
   each run shares with the last output, and compares only what lies beyond.
5. The merged order tells for each suffix which bytes around its anchor occur
   in a smaller document; the blocks cut these bytes.

Copies are combined to one entry for each block before they are sent, so a
suffix that very many documents share costs its bucket one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import CUT, MESSAGE, TEXTS, deliver, message, pack_texts, received, removed_bytes, texts_of, unpack, without
from ledgerlens.llm.text import BASE, BASE_INVERSE, BYTE_CODES, map_batches, mix, powers
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

LENGTH = 50
#: Stands for the bytes beyond the ends of a text; UTF-8 has no such byte.
OUTSIDE = 0xFF

#: Kinds of messages besides the texts.
REPEATED, PLACES, RUN, COVERED = range(1, 5)


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of all strings of ``length`` bytes within a text, and 48-bit hashes of what starts there."""
    gram = length // 2
    count = len(data) - gram + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = sums[gram:] - sums[:count]
    del sums
    hashes *= powers(BASE_INVERSE, len(data))[:count]
    hashes = mix(hashes)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width, reach = length - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    whole = np.zeros(len(least) + 1, np.int32)
    sized = np.diff(offsets) >= length
    np.add.at(whole, offsets[:-1][sized], 1)
    np.add.at(whole, offsets[1:][sized] - length + 1, -1)
    chosen = np.zeros(count, bool)
    chosen[(least[np.cumsum(whole[:-1]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(chosen)
    return at, hashes[at] >> np.uint64(16)


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the hashes by bucket, then value, and whether each in that order differs from the one before."""
    order = np.lexsort((hashes, hashes % np.uint64(buckets)))
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    return order, new


def send_hashes(length: int, buckets: int):
    """Each block tells every bucket its anchors' hashes, and which of them several of its documents have.

    A bucket's hashes go as the steps from one to the next, all lowest bytes
    first, so that the high bytes, which are nearly all 0, take no space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, offsets, ids = texts_of(row)
                at, hashes = find_anchors(data, offsets, length)
                if not len(at):
                    continue
                order, new = by_bucket(hashes, buckets)
                own = ids[np.searchsorted(offsets, at, "right") - 1][order]
                starts = np.flatnonzero(new)
                several = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
                hashes = hashes[order[starts]]
                bounds = np.searchsorted(hashes % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
                for bucket in np.flatnonzero(np.diff(bounds)).tolist():
                    part = slice(bounds[bucket], bounds[bucket + 1])
                    steps = np.diff(hashes[part] // np.uint64(buckets), prepend=np.uint64(0))
                    yield message(bucket, REPEATED, row["key"], bounds[bucket], a=steps.view(np.uint8).reshape(-1, 8).T, b=np.packbits(several[part]))

    return run


def match_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket tells each block which of its hashes another document has too, with one bit for each."""
    for _, rows in received(batches):
        parts, several = [], []
        for row in rows[REPEATED]:
            steps = np.ascontiguousarray(unpack(row["a"], np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]
            parts.append(np.cumsum(steps))
            several.append(np.unpackbits(unpack(row["b"], np.uint8), count=len(steps)).astype(bool))
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.concatenate(several)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        end = 0
        for row, part in zip(rows[REPEATED], parts):
            found = repeated[end : end + len(part)]
            end += len(part)
            if found.any():
                yield message(row["source"], REPEATED, 0, row["first"], a=np.packbits(found))


def repeated_anchors(hashes: np.ndarray, buckets: int, answers: list[dict]) -> np.ndarray:
    """Which anchors of a block have a hash that another document has too, by the answers of the buckets."""
    order, new = by_bucket(hashes, buckets)
    repeated = np.zeros(np.count_nonzero(new) + 7, bool)
    for row in answers:
        bits = np.unpackbits(unpack(row["a"], np.uint8)).astype(bool)
        repeated[row["first"] : row["first"] + len(bits)] |= bits
    known = np.empty(len(hashes), bool)
    known[order] = repeated[np.cumsum(new) - 1]
    return known


def contexts(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A row for each anchor: ``length`` bytes from it on, then the bytes before it from right to left."""
    before = length - length // 2
    text = np.searchsorted(offsets, at, "right") - 1
    low, high = offsets[text], offsets[text + 1]
    padded = np.concatenate([np.full(before, OUTSIDE, np.uint8), data, np.full(length, OUTSIDE, np.uint8)])
    steps = np.concatenate([np.arange(length), -np.arange(1, before + 1)])
    rows = np.empty((len(at), len(steps)), np.uint8)
    for column, step in enumerate(steps):
        place = at + step
        rows[:, column] = np.where((place >= low) & (place < high), padded[place + before], OUTSIDE)
    return rows


def sort_rows(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order of byte rows by ``first``, then by their bytes."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    words = wide.view(">u8").astype(np.uint64)
    return np.lexsort((*words.T[::-1], first))


def shared_prefix(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before; the full width if they are equal."""
    differ = rows[1:] != rows[:-1]
    shared = differ.argmax(axis=1)
    shared[~differ[np.arange(len(shared)), shared]] = rows.shape[1]
    return np.concatenate([[0], shared])


def send_runs(length: int, buckets: int):
    """Each block sends its sorted suffixes to their buckets, front-coded, and keeps where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in received(batches):
            if not rows[REPEATED]:
                continue
            data, offsets, ids = texts_of(rows[TEXTS][0])
            at, hashes = find_anchors(data, offsets, length)
            known = repeated_anchors(hashes, buckets, rows[REPEATED])
            at, hashes = at[known], hashes[known]
            suffixes = contexts(data, offsets, at, length)
            bucket = hashes % np.uint64(buckets)
            order = sort_rows(suffixes, bucket)
            suffixes, bucket = suffixes[order], bucket[order]
            shared = shared_prefix(suffixes)
            new = shared < suffixes.shape[1]
            new[1:] |= bucket[1:] != bucket[:-1]
            entry = np.empty(len(at), np.int32)
            entry[order] = np.cumsum(new) - 1
            yield message(key, PLACES, a=np.diff(at, prepend=0).astype(np.uint32), b=entry)
            own = ids[np.searchsorted(offsets, at, "right") - 1][order]
            starts = np.flatnonzero(new)
            least = np.minimum.reduceat(own, starts)
            suffixes, bucket, shared = suffixes[starts], bucket[starts], shared[starts]
            bounds = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            shared[bounds[:-1][np.diff(bounds) > 0]] = 0
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[b], bounds[b + 1])
                rest = suffixes[part][np.arange(suffixes.shape[1])[None, :] >= shared[part][:, None]]
                yield message(b, RUN, key, bounds[b], a=shared[part].astype(np.uint8), b=rest, c=least[part])

    return run


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> tuple[list[int], list[int], list[bytes]]:
    """Merge front-coded sorted runs of (shared prefix lengths, remaining bytes) with a loser tree.

    Returns for each output its run and the prefix it shares with the output
    before, and the distinct strings in order. Each loser keeps the prefix it
    shares with the string that beat it. A newcomer knows its prefix with the
    last output, which is that same string for every loser on its way up: the
    one that shares more is smaller, and only equals are compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    count = [0] * len(runs)
    place = [0] * len(runs)
    heads: list[bytes] = [b""] * len(runs)

    def advance(run: int) -> int:
        """Read the next string of a run; the prefix it shares with the one before, or -1 at the end."""
        shared, rest = runs[run]
        i = count[run]
        if i == len(shared):
            return -1
        same = shared[i]
        a = place[run]
        b = a + width - same
        heads[run] = heads[run][:same] + rest[a:b]
        count[run] = i + 1
        place[run] = b
        return same

    def compare(x: int, y: int, same: int) -> tuple[bool, int]:
        """Whether the head of ``x`` comes before that of ``y``, and their common prefix, known up to ``same``."""
        a, b = heads[x], heads[y]
        if a == b:
            return x < y, width
        differ = int.from_bytes(a[same:], "big") ^ int.from_bytes(b[same:], "big")
        at = width - (differ.bit_length() + 7) // 8
        return a[at] < b[at], at

    loser, prefix = [-1] * leaves, [-1] * leaves

    def play(node: int) -> tuple[int, int]:
        """First winner below a node, with the prefix it shares with nothing yet."""
        if node >= leaves:
            run = node - leaves
            return (run, 0) if run < len(runs) and advance(run) >= 0 else (-1, -1)
        (x, _), (y, _) = play(2 * node), play(2 * node + 1)
        if x < 0 or y < 0:
            loser[node], prefix[node] = -1, -1
            return (x, 0) if y < 0 else (y, 0)
        first, same = compare(x, y, 0)
        loser[node], prefix[node] = (y, same) if first else (x, same)
        return (x, 0) if first else (y, 0)

    winner, same = play(1) if leaves > 1 else ((0, 0) if advance(0) >= 0 else (-1, -1))
    of, shared_with_last, distinct = [], [], []
    while winner >= 0:
        of.append(winner)
        shared_with_last.append(same)
        if same < width:
            distinct.append(heads[winner])
        node = (winner + leaves) >> 1
        same = advance(winner)
        if same < 0:
            winner = -1
        while node:
            theirs = prefix[node]
            if theirs > same:
                winner, loser[node] = loser[node], winner
                prefix[node], same = same, theirs
            elif theirs == same and same >= 0:
                other = loser[node]
                first, common = compare(winner, other, same)
                prefix[node] = common
                if not first:
                    loser[node], winner = winner, other
            node >>= 1
    return of, shared_with_last, distinct


def covered_around(suffixes: np.ndarray, shared: np.ndarray, least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes before and after each anchor that a smaller document has in one string of ``length`` bytes.

    ``suffixes`` are distinct and sorted; ``least`` is the smallest document of each.
    """
    before, after = np.zeros(len(suffixes), np.uint8), np.zeros(len(suffixes), np.uint8)
    gram = length // 2
    group = np.cumsum(shared < gram)
    rows = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(rows):
        return before, after
    left = np.zeros(len(rows), np.uint64)
    own = least[rows]
    for back in range(length - gram + 1):
        if back:
            left = mix(left * BASE + BYTE_CODES[suffixes[rows, length + back - 1]])
        ahead = length - back
        inside = suffixes[rows, ahead - 1] != OUTSIDE
        if back:
            inside &= suffixes[rows, length + back - 1] != OUTSIDE
        some = np.flatnonzero(inside)
        if not len(some):
            continue
        key = mix(left[some] + np.cumsum(shared < ahead)[rows[some]].astype(np.uint64) * BASE)
        order = np.argsort(key)
        starts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
        smallest = np.repeat(np.minimum.reduceat(own[some[order]], starts), np.diff(np.append(starts, len(order))))
        found = rows[some[order[smallest < own[some[order]]]]]
        before[found] = back
        after[found] = np.maximum(after[found], ahead)
    return before, after


def merge_buckets(length: int):
    """A bucket merges its runs and tells each block what smaller documents have of its suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in received(batches):
            sent = rows[RUN]
            width = 2 * length - length // 2
            of, shared, distinct = merge_runs([(zstandard.decompress(r["a"]), zstandard.decompress(r["b"])) for r in sent], width)
            of, shared = np.array(of), np.array(shared)
            owners = [unpack(r["c"], np.int64) for r in sent]
            order = np.argsort(of, kind="stable")
            smallest = np.empty(len(of), np.int64)
            smallest[order] = np.concatenate(owners)
            starts = np.flatnonzero(shared < width)
            least = np.minimum.reduceat(smallest, starts)
            suffixes = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, width)
            before, after = covered_around(suffixes, shared[starts], least, length)
            entry = (np.cumsum(shared < width) - 1)[order]
            end = 0
            for row, own in zip(sent, owners):
                mine = entry[end : end + len(own)]
                end += len(own)
                yield message(row["source"], COVERED, 0, row["first"], a=least[mine], b=before[mine], c=after[mine])

    return run


def cut_blocks(length: int):
    """Each block removes what smaller documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in received(batches):
            data, offsets, ids = texts_of(rows[TEXTS][0])
            change = np.zeros(len(data) + 1, np.int32)
            for places in rows[PLACES]:
                at, entry = np.cumsum(unpack(places["a"], np.uint32), dtype=np.int64), unpack(places["b"], np.int32)
                answers = sorted(rows[COVERED], key=lambda r: r["first"])
                least, before, after = (np.concatenate([unpack(r[c], kind) for r in answers])[entry] for c, kind in (("a", np.int64), ("b", np.uint8), ("c", np.uint8)))
                text = np.searchsorted(offsets, at, "right") - 1
                copied = ids[text] > least
                low = np.where(copied, np.maximum(offsets[text], at - (length - length // 2)), at - before.astype(np.int64))
                high = np.where(copied, np.minimum(offsets[text + 1], at + length), at + after.astype(np.int64))
                held = high - low >= length
                np.add.at(change, low[held], 1)
                np.add.at(change, high[held], -1)
            gone = np.cumsum(change[:-1]) > 0
            yield without(data, offsets, ids, gone)

    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every document.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes that
    covers it also starts in a document with a smaller ``doc_id``. ``removed``
    lists the spans in the original bytes, ``kept`` holds the other bytes. A
    NULL text is empty. Rows that repeat a ``doc_id`` don't remove each other's
    text. Only ``doc_id`` and ``text`` are read.
    """
    run_dir = new_run_dir(docs.sparkSession, "repeated-strings")
    texts = stage(pack_texts(docs), f"{run_dir}/texts")
    buckets = max(1, texts.count() // 2)
    repeated = map_batches(deliver(map_batches(texts, send_hashes(length, buckets), MESSAGE)), match_hashes, MESSAGE)
    sorted_runs = stage(map_batches(deliver(texts.union(repeated)), send_runs(length, buckets), MESSAGE), f"{run_dir}/runs")
    covered = map_batches(deliver(sorted_runs.where(F.col("kind") == RUN)), merge_buckets(length), MESSAGE)
    answers = texts.union(sorted_runs.where(F.col("kind") == PLACES)).union(covered)
    return map_batches(deliver(answers), cut_blocks(length), CUT)


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that a smaller document has."""
    cut = remove_repeated_strings(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", removed_bytes().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

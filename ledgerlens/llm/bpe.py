"""Byte-level BPE encoding and decoding that guesses first and merges only where the guess fails.

Each new word is cut greedily into the longest tokens of the vocabulary. Such a
guess is the true encoding exactly when every token encodes to itself and no
merge crosses a boundary between two neighbouring tokens. The second condition
is checked for all pairs of a batch at once in numpy. Only words that fail it
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from ledgerlens.llm.text import extend
from ledgerlens.sources.tables import table_path

#: How the vocabulary's pre-tokenizer splits texts into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split for the standard library's faster matcher. It is right for texts without the characters
#: of ``UNUSUAL``, where word characters are letters, the digits 0-9 and the underscore.
SIMPLE_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
UNUSUAL = re.compile("[^\x00-\x1b\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\u02af\u2010-\u2027\u20ac]")
CACHED_WORDS = 1_000_000
BATCH_TEXTS = 1000
NEVER = np.int64(2**40)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encoder for the text of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        of = printable_bytes()

        def raw(token: str) -> bytes:
            return bytes(of[c] for c in token)

        model = data["model"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids = {raw(t): i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.longest = max(map(len, self.ids))
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (self.ids[raw(t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            new = self.ids[self.bytes[a] + self.bytes[b]]
            self.merges[a, b] = rank, new
            if self.rank[new] < 0:
                self.left[new], self.right[new], self.rank[new] = a, b, rank
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.whole = np.ones(size, bool)
        inner = np.flatnonzero(self.rank >= 0)
        self.whole[inner] = self.apart(self.left[inner], self.right[inner], self.rank[inner])
        for i in inner[~self.whole[inner]].tolist():
            self.whole[i] = self.merge(self.bytes[i]) == [i]
        #: Token ids of known words, as packed 32-bit integers.
        self.words: dict[str, bytes] = {}
        self.pattern = regex.compile(WORD_PATTERN)
        self.marks = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special)) if self.special else None

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the boundary between tokens ``a`` and ``b`` (before rank ``until``).

        Goes back in time from the finished tokens: undoes the later of the two
        merges that made the pieces at the boundary, and checks whether these
        pieces would have merged with each other first. Of equal merges the left
        one comes first.
        """
        size = len(self.bytes)
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_until = np.full(len(a), NEVER) if until is None else until.copy()
        b_until = a_until - (until is not None)
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            keys = x * size + y
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            merge = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            good[live] = ~((merge < a_until[live]) & (merge <= b_until[live]))
            undo_a = self.rank[x] > self.rank[y]
            go = good[live] & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            left, right = live[go & undo_a], live[go & ~undo_a]
            a_until[left], b_until[right] = self.rank[a[left]], self.rank[b[right]]
            a[left], b[right] = self.right[a[left]], self.left[b[right]]
            live = live[go]
        return good

    def guess(self, word: bytes) -> list[int]:
        """Longest tokens from left to right."""
        ids, at, end = self.ids, 0, len(word)
        out = []
        while at < end:
            stop = min(end, at + self.longest)
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges of a word in order of rank, from left to right."""
        parts: list[int] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i] if parts[i] >= 0 else len(parts)
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (new := (parts[k], parts[after[k]])) in self.merges:
                    heapq.heappush(heap, (self.merges[new][0], k, new))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word: guessed, checked together, and merged where the check fails."""
        guesses = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        of = np.repeat(np.arange(len(words)), sizes)
        wrong = np.zeros(len(words), bool)
        wrong[of[~self.whole[flat]]] = True
        near = np.flatnonzero(of[1:] == of[:-1])
        pairs, back = np.unique(flat[near] * len(self.bytes) + flat[near + 1], return_inverse=True)
        crossed = ~self.apart(pairs // len(self.bytes), pairs % len(self.bytes))
        wrong[of[near[crossed[back]]]] = True
        for i in np.flatnonzero(wrong).tolist():
            guesses[i] = self.merge(words[i])
        return guesses

    def plain_words(self, text: str) -> list[str]:
        """The words of a text without regard to special tokens."""
        return (self.pattern if UNUSUAL.search(text) else SIMPLE_PATTERN).findall(text)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if not any(token in text for token in self.special):
            return self.plain_words(text)
        out, end = [], 0
        for mark in self.marks.finditer(text):
            out += self.plain_words(text[end : mark.start()])
            out.append(mark[0])
            end = mark.end()
        return out + self.plain_words(text[end:])

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as packed 32-bit integers."""
        return self.encode_batch([text])[0]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as packed 32-bit integers."""
        split = [self.split(t) for t in texts]
        new = list(set().union(*split).difference(self.words))
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = list(set().union(*split))
        plain = [w for w in new if w not in self.special]
        for word, ids in zip(plain, self.encode_words([w.encode() for w in plain]), strict=True):
            self.words[word] = array("i", ids).tobytes()
        self.words.update({w: array("i", [i]).tobytes() for w, i in self.special.items()})
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def shared_encoder(spark: SparkSession, tokenizer_path: str):
    """A function that gives each Python worker its encoder, built once from the broadcast vocabulary file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    built: list[BytePairEncoder] = []

    def encoder() -> BytePairEncoder:
        if not built:
            built.append(BytePairEncoder(definition.value))
        return built[0]

    return encoder


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` to documents. A NULL or empty text has no tokens."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def results(texts: pa.Array) -> list[pa.Array]:
        ids = []
        for first in range(0, len(texts), BATCH_TEXTS):
            ids += encoder().encode_batch([t or "" for t in texts.slice(first, BATCH_TEXTS).to_pylist()])
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return extend(docs, [StructField("token_ids", ArrayType(IntegerType()))], results)


def decode_ids(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. NULL ids give an empty text."""
    encoder = shared_encoder(rows.sparkSession, tokenizer_path)

    def results(ids: pa.Array) -> list[pa.Array]:
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        return [pa.array([encoder().decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())]

    return extend(rows, [StructField("decoded", StringType())], results, "token_ids")


def token_round_trip_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them.

    ``tokenizer_path`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder named by the environment variable ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Count the tokens of documents under edits without encoding them anew.

Each document gets a segment tree over groups of its words, with the characters
and tokens below every node. An edit re-encodes the groups that it touches,
with at least ``REACH`` characters before and as much after as it takes until
words end where they did before. Then the sums on the way to the root are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlens.llm.bpe import BytePairEncoder, shared_encoder
from ledgerlens.llm.text import extend

GROUP_WORDS = 32
#: A word can end elsewhere if one of so many characters after it changes: in ``'rx`` the first word is ``'``, in ``'re`` all.
REACH = 2
#: Characters of documents whose new words are encoded together.
RUN_CHARS = 1 << 20
#: So many new words or fewer are merged one by one, which is quicker than to check guesses in numpy.
FEW_WORDS = 16

#: The text of a document in pieces, and their numbers of tokens.
GROUPS = ArrayType(StructType([StructField("text", StringType()), StructField("tokens", LongType())]))


class WordCounter:
    """Splits texts into words and knows the number of tokens of each. Control strings are ordinary text."""

    def __init__(self, encoder: BytePairEncoder, limit: int = 1_000_000):
        self.encoder, self.limit = encoder, limit
        self.tokens: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        encoded = self.encoder.encode_words(raw) if len(words) > FEW_WORDS else map(self.encoder.merge, raw)
        self.tokens.update(zip(words, map(len, encoded), strict=True))

    def split(self, texts: list[str]) -> list[tuple[list[str], list[int]]]:
        """The words of each text, and the number of tokens of each word."""
        split = [self.encoder.plain_words(t) for t in texts]
        new = set().union(*split).difference(self.tokens)
        if len(self.tokens) + len(new) > self.limit:
            self.tokens.clear()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        return [(words, list(map(self.tokens.__getitem__, words))) for words in split]


def grouped(words: list[str], tokens: list[int]) -> list[tuple[str, int]]:
    """Words in groups of ``GROUP_WORDS``, as their text and their number of tokens."""
    return [("".join(words[i : i + GROUP_WORDS]), sum(tokens[i : i + GROUP_WORDS])) for i in range(0, len(words), GROUP_WORDS)]


class TokenTree:
    """The text of a document in groups of whole words, and a tree of their numbers of characters and tokens."""

    def __init__(self, groups: list[tuple[str, int]], counter: WordCounter):
        self.counter = counter
        #: Characters encoded by edits so far.
        self.encoded = 0
        self._build(groups)

    def _build(self, groups: list[tuple[str, int]]) -> None:
        groups = groups or [("", 0)]
        self.texts = [text for text, _ in groups]
        self.size = 1 << (len(groups) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        self.chars[self.size : self.size + len(groups)] = map(len, self.texts)
        self.tokens[self.size : self.size + len(groups)] = [tokens for _, tokens in groups]
        for node in range(self.size - 1, 0, -1):
            self._sum(node)
        self.built_chars = self.chars[1]

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, group: int, text: str, tokens: int) -> None:
        node = group + self.size
        self.texts[group], self.chars[node], self.tokens[node] = text, len(text), tokens
        while node := node >> 1:
            self._sum(node)

    def _find(self, place: int) -> tuple[int, int]:
        """The group that holds the character at ``place`` (or the last one), and where the group starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` on by ``text``; both are cut to fit the document."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        if start == end and not text:
            return
        first, offset = self._find(max(start - 1, 0))
        while start - offset < REACH and (before := next((g for g in range(first - 1, -1, -1) if self.texts[g]), None)) is not None:
            first, offset = before, offset - len(self.texts[before])
        last, _ = self._find(end)
        region = "".join(self.texts[first : last + 1])
        region = region[: start - offset] + text + region[end - offset :]
        while True:
            ahead = next((g for g in range(last + 1, len(self.texts)) if self.texts[g]), None)
            [(words, tokens)] = self.counter.split([region + (self.texts[ahead] if ahead else "")])
            self.encoded += len(region)
            count = size = 0
            while size < len(region):
                size += len(words[count])
                count += 1
            if size == len(region):
                break
            region += self.texts[ahead]
            last = ahead
        self._set(first, region, sum(tokens[:count]))
        for group in range(first + 1, last + 1):
            if self.texts[group]:
                self._set(group, "", 0)
        if len(region) > max(4096, self.built_chars // 4):
            self._build(grouped(*self.counter.split(["".join(self.texts)])[0]))

    def count(self) -> int:
        return self.tokens[1]

    def groups(self) -> list[tuple[str, int]]:
        """The groups with text, and the tokens of each; a tree built from them goes on where this one is."""
        return [(text, self.tokens[self.size + i]) for i, text in enumerate(self.texts) if text]


def runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts, each of about ``RUN_CHARS`` characters or a single longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > RUN_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def count_tokens(docs: DataFrame, tokenizer_path: str, keep_groups: bool = False) -> DataFrame:
    """Add ``n_tokens_before``, ``n_tokens`` and ``n_encoded`` to documents with ``text`` and ``edits``.

    ``edits`` is an array of (start, length, text) in characters, applied in
    order, each to the result of those before. Positions beyond the text are
    cut to fit; NULLs count as 0 or empty. ``n_encoded`` is the number of
    characters that edits had to encode. A NULL text is empty. ``text`` and
    ``edits`` are not returned.

    With ``keep_groups`` the edited text is returned as ``groups``, an array of
    its pieces with their numbers of tokens. Documents that have ``groups``
    instead of ``text`` start from them, so only what edits touch is encoded.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    counters: list[WordCounter] = []
    source = "text" if "text" in map(str.lower, docs.columns) else "groups"

    def trees(content: list) -> Iterator[TokenTree]:
        if source == "groups":
            yield from (TokenTree([(g["text"], g["tokens"]) for g in groups or ()], counters[0]) for groups in content)
            return
        texts = [t or "" for t in content]
        for first, last in runs(texts):
            yield from (TokenTree(grouped(*split), counters[0]) for split in counters[0].split(texts[first:last]))

    def results(rows: pa.Array) -> list[pa.Array]:
        if not counters:
            counters.append(WordCounter(encoder()))
        out, groups = [], []
        for tree, changes in zip(trees(rows.field(source).to_pylist()), rows.field("edits").to_pylist(), strict=True):
            before = tree.count()
            for edit in changes or ():
                if edit is not None:
                    tree.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
            out.append((before, tree.count(), tree.encoded))
            if keep_groups:
                groups.append([{"text": text, "tokens": tokens} for text, tokens in tree.groups()])
        columns = np.array(out, np.int64).reshape(-1, 3)
        kept = [pa.array(groups, pa.list_(pa.struct([("text", pa.string()), ("tokens", pa.int64())])))] if keep_groups else []
        return [*(pa.array(np.ascontiguousarray(columns[:, i])) for i in range(3)), *kept]

    others = [c for c in docs.columns if c.lower() not in (source, "edits", "_document")]
    packed = docs.selectExpr(*(f"`{c}`" for c in others), f"struct({source}, edits) as _document")
    fields = [StructField(name, LongType()) for name in ("n_tokens_before", "n_tokens", "n_encoded")]
    if keep_groups:
        fields.append(StructField("groups", GROUPS))
    return extend(packed, fields, results, "_document", keep_text=False)

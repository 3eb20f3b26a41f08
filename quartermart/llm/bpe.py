"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

Encoded texts form a monoid: the tokens of a text follow from the tokens of its two halves. Texts
are cut in halves at any character down to short parts, the parts are encoded, and neighbours are
joined up the tree. Very long texts are cut into segments that different tasks encode.

Joining re-encodes only a window around the seam. The window first grows to the nearest places where
no match of the split pattern can cross, so tokens beyond them stay. Inside a match that the seam
cuts, it grows until the tokens at both of its ends form stable pairs with their neighbours outside.
A pair is stable if its joined bytes encode to that same pair, and a sequence whose neighbours are all
stable pairs is what encoding its bytes gives: the first merge across a token's edge would also be
made when that pair is encoded alone.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.store import stored
from quartermart.llm.text import free_name, pieces

#: How texts are split before their bytes are merged; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places that no match of PATTERN crosses, whatever stands around them.
BREAK = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")
SPLIT = regex.compile(PATTERN)
#: Characters in a part that is encoded at once, and in a segment that one task encodes.
PART, SEGMENT = 1 << 12, 1 << 16
#: Neighbouring segments that one task joins, and tokens decoded at once.
FAN, DECODED = 64, 1 << 18


class Encoder:
    """Encodes, joins and decodes with one vocabulary: lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.whole = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.merges = tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        size = max(self.bytes_of, default=-1) + 1
        self.lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def merge(self, word: bytes) -> list[int]:
        """The tokens of bytes that lie within one match of the pattern."""
        return self.merges._core_bpe.encode_single_piece(word) if word else []

    def stable(self, a: int, b: int) -> bool:
        return self.merge(self.bytes_of[a] + self.bytes_of[b]) == [a, b]

    def join_merged(self, a: list[int], b: list[int]) -> list[int]:
        """``merge`` of two byte strings put together, from the tokens of each."""
        if not a or not b or self.stable(a[-1], b[0]):
            return a + b
        left = right = 2
        while True:
            i, j = max(0, len(a) - left), min(len(b), right)
            window = self.merge(self.spell(a[i:] + b[:j]))
            before = i == 0 or self.stable(a[i - 1], window[0])
            after = j == len(b) or self.stable(window[-1], b[j])
            if before and after:
                return a[:i] + window + b[j:]
            left, right = left * (1 if before else 2), right * (1 if after else 2)

    def part_of(self, ids: list[int], edges: np.ndarray, start: int, end: int) -> list[int]:
        """``merge`` of bytes ``start`` to ``end`` of a merged string whose tokens end at ``edges``."""
        i, j = int(np.searchsorted(edges, start)), int(np.searchsorted(edges, end, "right")) - 1
        if i > j:  # within one token
            return self.merge(self.spell(ids[i - 1 : i])[start - int(edges[i - 1]) : end - int(edges[i - 1])])
        head = self.spell(ids[i - 1 : i])[start - int(edges[i]) :] if start < edges[i] else b""
        tail = self.spell(ids[j : j + 1])[: end - int(edges[j])] if end > edges[j] else b""
        return self.join_merged(self.join_merged(self.merge(head), ids[i:j]), self.merge(tail))

    def join(self, a: list[int], b: list[int]) -> list[int]:
        """The tokens of two texts put together, from the tokens of each."""
        if not a or not b:
            return a + b
        i, left = self.last_break(a)
        j, right = self.first_break(b)
        seam, size = len(left.encode()), len(left.encode()) + len(right.encode())
        # merged runs of old tokens: the matches of either side on its own
        runs = [(s, e, ids, edges) for text, ids, base in ((left, a[i:], 0), (right, b[:j], seam)) for s, e, ids, edges in self.matches(text, ids, base)]
        out, at, k = a[:i], 0, 0
        for match in SPLIT.finditer(left + right):
            end, tokens = at + len(match[0].encode()), []
            while at < end:
                s, e, ids, edges = runs[k]
                stop = min(e, end)
                tokens = self.join_merged(tokens, ids if (at, stop) == (s, e) else self.part_of(ids, edges, at - s, stop - s))
                at, k = stop, k + (stop == e)
            out = out + tokens
        assert at == size
        return out + b[j:]

    def matches(self, text: str, ids: list[int], base: int):
        """Start, end, tokens and token edges of every match in ``text``, whose tokens are ``ids``."""
        edges = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        at = 0
        for match in SPLIT.finditer(text):
            end = at + len(match[0].encode())
            i, j = np.searchsorted(edges, [at, end])
            yield base + at, base + end, ids[i:j], edges[i : j + 1] - at
            at = end

    def last_break(self, ids: list[int]) -> tuple[int, str]:
        """The token at the last sure break of a text (0 if none), and the text from there on."""
        n = 8
        while True:
            n = min(n, len(ids))
            tail = self.spell(ids[-n:])
            cut = next((k for k in range(min(4, len(tail))) if tail[k] & 0xC0 != 0x80), 0) if n < len(ids) else 0
            text = tail[cut:].decode()
            found = [m.start() for m in BREAK.finditer(text) if 0 < m.start() < len(text)]
            if found or n == len(ids):
                rest = text[found[-1] :] if found else text
                at, k = len(rest.encode()), len(ids)
                while at > 0:
                    k -= 1
                    at -= len(self.bytes_of[ids[k]])
                return k, rest
            n *= 2

    def first_break(self, ids: list[int]) -> tuple[int, str]:
        """The token after the first sure break of a text (their number if none), and the text before it."""
        n = 8
        while True:
            n = min(n, len(ids))
            text = self.spell(ids[:n]).decode(errors="ignore" if n < len(ids) else "strict")
            found = next((m.start() for m in BREAK.finditer(text) if 0 < m.start() < len(text)), None)
            if found or n == len(ids):
                rest = text[:found] if found else text
                at, k = len(rest.encode()), 0
                while at > 0:
                    at -= len(self.bytes_of[ids[k]])
                    k += 1
                return k, rest
            n *= 2

    def encode(self, text: str, part: int = PART) -> list[int]:
        """The tokens of ``text``: halves are encoded, then joined."""
        if len(text) <= part:
            return self.whole.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half], part), self.encode(text[half:], part))

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """The tokens of neighbouring texts put together, two at a time."""
        while len(parts) > 1:
            parts = [self.join(*pair) if len(pair) == 2 else pair[0] for pair in (parts[i : i + 2] for i in range(0, len(parts), 2))]
        return parts[0]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after the other."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        size = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(size)]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """One encoder a process for each vocabulary."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(texts: DataFrame, vocabulary: bytes, text: str = "text", into: str = "tokens", part: int = PART, segment: int = SEGMENT) -> DataFrame:
    """Add the token ids of every text as column ``into``, replacing one of that name.

    Null and empty texts have no tokens; special tokens are never produced. ``vocabulary`` is the
    content of a rank file in which every entry is what its own bytes merge to, as trained ones are.
    Texts of more than ``segment`` characters are cut, encoded by different tasks and joined again.
    """
    texts = texts.drop(into)
    own = texts.columns
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)  # about a megabyte

    def encode(batches):
        for batch, _, _ in pieces(batches, text):
            found = [encoder(shared.value).encode(x, part) if x else [] for x in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*own, into])

    def cut(batches):
        for batch in batches:
            for row, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = whole.as_py()
                for at in range(0, len(whole), segment):
                    yield pa.record_batch([pa.array([row]), pa.array([at // segment]), pa.array([whole[at : at + segment]])], ["row", "at", "part"])

    def encode_parts(batches):
        for batch in batches:
            for row, at, piece in zip(*(batch.column(i) for i in range(3))):
                found = encoder(shared.value).encode(piece.as_py(), part)
                yield pa.record_batch([pa.array([row.as_py()]), pa.array([at.as_py()]), pa.array([found], pa.list_(pa.int32()))], ["row", "at", "ids"])

    def join_parts(pdf):
        found = encoder(shared.value).join_all([x.tolist() for x in pdf.sort_values("at")["ids"]])
        return pdf.iloc[:1].assign(at=pdf["at"].min() // FAN, ids=[found])

    schema = T.StructType([*texts.schema, T.StructField(into, T.ArrayType(T.IntegerType()))])
    size = F.coalesce(F.length(text), F.lit(0))
    short = texts.where(size <= segment).mapInArrow(encode, schema)
    row = free_name(own, "row_number")
    long = stored(texts.where(size > segment).withColumn(row, F.monotonically_increasing_id()), "long-texts")
    longest = long.agg(F.max(F.length(text))).first()[0]
    if longest is None:
        return short
    parts = long.select(row, text).mapInArrow(cut, "row long, at long, part string").repartition("row", "at").mapInArrow(encode_parts, "row long, at long, ids array<int>")
    left = -(-longest // segment)
    while left > 1:
        parts = parts.groupBy("row", F.expr(f"at div {FAN}").alias("group")).applyInPandas(join_parts, "row long, at long, ids array<int>")
        left = -(-left // FAN)
    whole = long.join(parts.select(F.col("row").alias(row), F.col("ids").alias(into)), row)
    return short.unionByName(whole.select(*own, into))


def decode_tokens(encoded: DataFrame, vocabulary: bytes, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that every row's token ids stand for as column ``into``, replacing one of that name.

    Null and empty lists give no bytes.
    """
    encoded = encoded.drop(into)
    own = encoded.columns
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(tokens))
            edges = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            values, i = ids.flatten().to_numpy(), 0
            while i < len(ids):
                j = max(i + 1, int(np.searchsorted(edges, edges[i] + DECODED, "right")) - 1)
                part = values[edges[i] : edges[j]]
                ends = np.concatenate([[0], np.cumsum(encoder(shared.value).lengths[part])])[edges[i : j + 1] - edges[i]]
                found = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(encoder(shared.value).decode(part))])
                yield pa.record_batch([*batch.slice(i, j - i).columns, found], [*own, into])
                i = j

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField(into, T.BinaryType())]))

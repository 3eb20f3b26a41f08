"""Vectorised text handling inside Arrow tasks: words, windows and their 64-bit hashes.

A batch of documents is handled as one byte buffer. All its words (or lines) are hashed together,
eight bytes a step, and a polynomial over word hashes, taken from running sums, gives the hash of
every window of consecutive words. Equal hashes are taken as equal texts: with 64 mixed bits a wrong
match among a million distinct entries has odds of about one in 37 million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

U64 = np.uint64
#: Bytes handled at once; a longer document is handled alone.
PIECE = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Each byte with A-Z lower-cased.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
#: Longer ranges are hashed one by one.
LONG = 1 << 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the table is kept and doubled as needed."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE + 1, 2 * len(table) if table is not None else 0), base, U64)
        table[0] = 1
        np.cumprod(table, out=table)
        _tables[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about PIECE bytes: the rows, their bytes, each row's start."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, starts = text_bytes(batch.column(batch.schema.get_field_index(column)))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + PIECE, "right")) - 1)
            yield batch.slice(i, j - i), data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]
            i = j


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray | None = None, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range, with every byte first replaced by its entry in ``letters``.

    Eight bytes at a time are added to a range's state, which is mixed before the next eight, so a
    pattern in the text cannot cancel out. Another ``seed`` gives an independent hash.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data if letters is None else letters[data]
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    length = ends - starts
    out = mix(length.astype(U64) + U64((seed + 1) * _BASE % 2**64))
    short = np.flatnonzero(length <= LONG)
    done = 0
    while len(short):
        part = eight[starts[short] + done]
        rest = length[short] - done
        last = rest < 8
        part[last] &= (U64(1) << (U64(8) * rest[last].astype(U64))) - U64(1)
        out[short] = mix((out[short] ^ part) * U64(_BASE) + U64(1))
        done += 8
        short = short[rest > 8]
    for i in np.flatnonzero(length > LONG):
        digest = hashlib.blake2b(padded[starts[i] : ends[i]], digest_size=8, salt=seed.to_bytes(8, "little"))
        out[i] = int.from_bytes(digest.digest(), "little")
    return out


@dataclass
class Words:
    """Words of a run of documents: byte ranges, and each document's first word (one entry more than documents)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, rows: np.ndarray) -> Words:
    """Words are maximal runs of bytes other than ASCII white space; they never span two documents."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    edge[0] = edge[-1] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    return Words(starts, np.flatnonzero(inside & after) + 1, np.searchsorted(starts, rows))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive entries; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    sums = np.zeros(len(hashes) + 1, U64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, n))


def within(row: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, whether it lies within one document."""
    return row[: len(row) - size + 1] == row[size - 1 :] if len(row) >= size else np.zeros(0, bool)


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose rows are ``values[first[i]:first[i+1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def kept_texts(data: np.ndarray, keep: np.ndarray, rows: np.ndarray, null: pa.Array | None = None) -> pa.Array:
    """The texts that remain of the bytes where ``keep`` is true; rows that were null stay null."""
    ends = np.concatenate([[0], np.cumsum(keep)])[rows].astype(np.int32)
    out = pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[keep])))
    return out if null is None or not null.null_count else pa.compute.if_else(null.is_null(), None, out)


def join_words(data: np.ndarray, words: Words, stays: np.ndarray, rows: np.ndarray, null: pa.Array | None = None) -> pa.Array:
    """The texts made of the words numbered in ``stays`` (ascending), joined by one blank; null rows stay null."""
    row = words.row[stays]
    mark = np.zeros(len(data) + 1, np.int8)
    mark[words.starts[stays]] = 1
    mark[words.ends[stays]] -= 1
    keep = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    blanks = words.ends[stays[:-1]][row[1:] == row[:-1]]
    keep[blanks] = True
    data = data.copy()
    data[blanks] = 32
    return kept_texts(data, keep, rows, null)


def listed(hashes: np.ndarray, row: np.ndarray, lists_: pa.Array) -> np.ndarray:
    """Whether each row's hash is among the values of that row's list (null list: none)."""
    lists_ = lists_.fill_null([]) if lists_.null_count else lists_
    values = lists_.flatten().to_numpy().astype(np.int64).view(U64)
    if not len(values):
        return np.zeros(len(hashes), bool)
    of = np.repeat(np.arange(len(lists_)), lists_.value_lengths().to_numpy())
    salt = U64(0xD1342543DE82EF95)
    return np.isin(mix(hashes ^ (row.astype(U64) * salt)), mix(values ^ (of.astype(U64) * salt)))


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    while name in taken:
        name += "_"
    return name

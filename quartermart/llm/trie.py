"""A compact index of word hashes: an Elias-Fano sequence, memory-mapped by tasks."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

from quartermart.llm.text import U64


class EliasFano:
    """A rising sequence of 64-bit integers in about two bits each plus their low bits.

    High parts are a bit vector with a one per value and a zero per bucket; low parts are packed side
    by side. A directory of zeros per 64 bits leads a search straight to its bucket.
    """

    def __init__(self, arrays: dict[str, np.ndarray], low: int):
        self.arrays, self.low = arrays, low

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(U64)
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        high = (values >> U64(low)).astype(np.int64)
        bits = np.zeros(((high[-1] if n else 0) + n + 2 + 63) // 64 * 64 + 64, np.uint8)
        bits[high + np.arange(n)] = 1
        marks = np.packbits(bits, bitorder="little").view(U64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(marks).astype(np.int64))]).astype(np.uint32)
        packed = np.zeros((n * low + 63) // 64 + 2, U64)
        rest = values & U64((1 << low) - 1)
        at = np.arange(n, dtype=np.int64) * low
        word, shift = at >> 6, (at & 63).astype(U64)
        np.bitwise_or.at(packed, word, rest << shift)
        spill = shift.astype(np.int64) + low > 64
        np.bitwise_or.at(packed, word[spill] + 1, rest[spill] >> (U64(64) - shift[spill]))
        return cls({"marks": marks, "zeros": zeros, "packed": packed, "size": np.array([n])}, low)

    def _start(self, bucket: np.ndarray) -> np.ndarray:
        """The number of values in lower buckets: the ones before the bucket's zero number ``bucket - 1``."""
        marks, zeros = self.arrays["marks"], self.arrays["zeros"]
        nth = bucket - 1
        word = np.searchsorted(zeros, np.maximum(nth, 0).astype(np.uint32), "right") - 1
        left = np.maximum(nth, 0) - zeros[word].astype(np.int64)
        free, at = ~marks[word], np.zeros(len(bucket), U64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count((free >> at) & U64((1 << step) - 1)).astype(np.int64)
            skip = below <= left
            left -= np.where(skip, below, 0)
            at += np.where(skip, U64(step), U64(0))
        return np.where(nth < 0, 0, word * 64 + at.astype(np.int64) - nth)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 where it is absent: its first successor in its bucket decides."""
        n, low = int(self.arrays["size"][0]), self.low
        out = np.full(len(values), -1, np.int64)
        if not n or not len(values):
            return out
        packed, zeros = self.arrays["packed"], self.arrays["zeros"]
        high = (values >> U64(low)).astype(np.int64)
        todo = np.flatnonzero(high < int(zeros[-1]) - 1)
        at, end = self._start(high[todo]), np.minimum(self._start(high[todo] + 1), n)
        want = values[todo] & U64((1 << low) - 1)
        while len(todo):
            inside = at < end
            todo, at, end, want = todo[inside], at[inside], end[inside], want[inside]
            bit = at * low
            word, shift = bit >> 6, (bit & 63).astype(U64)
            more = np.where(shift > 0, packed[word + 1] << ((U64(64) - shift) & U64(63)), U64(0))
            rest = (packed[word] >> shift | more) & U64((1 << low) - 1)
            same = rest == want
            out[todo[same]] = at[same]
            go = rest < want
            todo, at, end, want = todo[go], at[go] + 1, end[go], want[go]
        return out


class Mapped:
    """Named arrays in one block of bytes, which tasks write to an unlinked file and map into memory."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.places, parts, at = {}, [], 0
        for name, x in arrays.items():
            raw = np.ascontiguousarray(x).tobytes()
            raw += bytes(-len(raw) % 8)
            self.places[name] = at, len(x), x.dtype.str
            parts.append(raw)
            at += len(raw)
        self.block = b"".join(parts)

    def __reduce__(self):
        return _mapped, (self.places, bytes(self.block))

    def __getitem__(self, name: str) -> np.ndarray:
        at, n, kind = self.places[name]
        return np.frombuffer(self.block, np.dtype(kind), n, at)


def _mapped(places: dict, block: bytes) -> Mapped:
    out = Mapped.__new__(Mapped)
    out.places = places
    with tempfile.TemporaryFile() as file:
        file.write(block)
        file.flush()
        out.block = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return out

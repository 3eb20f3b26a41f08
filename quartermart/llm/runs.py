"""Periodic runs: stretches of text in which a sequence of words keeps repeating.

A run is found from a block of words and that block's next copies. Blocks have sizes 8, 16, 32 and so
on and start at multiples of their size; every long enough run holds one of them, and its copy one
period later starts in the window next to it. All copies of a block are neighbours in the suffix array, and
a wavelet tree over the array's positions finds the next one from a given place on. Copies in a
window are evenly spaced, so they are given by the first, the second and the last, and only a few of their
distances can be a period. Each such candidate is extended to both sides as far as the words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quartermart.llm.text import U64, find_words, hash_ranges, join_words, mix, pieces, window_hashes

#: Words in the smallest block. Runs of three copies and at least three blocks always hold a block and its copy.
BLOCK = 8
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


class WaveletTree:
    """Answers which values of a sequence lie in a range of places, for many ranges at once."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(int(limit).bit_length())):
            one = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(one)]), int(np.count_nonzero(~one))))
            values = np.concatenate([values[~one], values[one]])

    def below(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values at places ``start`` to ``end`` are smaller than ``value``."""
        n = np.zeros(len(start), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[start], ones[end]
            one = (value >> bit) & 1 == 1
            n += np.where(one, (end - b) - (start - a), 0)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return n

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones at places ``start`` to ``end``."""
        value = np.zeros(len(start), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[start], ones[end]
            smaller = (end - b) - (start - a)
            one = k >= smaller
            k = k - np.where(one, smaller, 0)
            value |= one.astype(np.int64) << bit
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return value


class Suffixes:
    """The suffix array of a sequence, as far as blocks repeat, with the classes of equal blocks of every size."""

    def __init__(self, letters: np.ndarray):
        self.letters, n = letters, len(letters)
        hashes = window_hashes(letters, BLOCK)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        several = np.zeros(len(order), bool)
        several[1:] |= same
        several[:-1] |= same
        self.places = order[several]
        self.classes, self.blocks = [], []
        open_, new = np.arange(len(self.places)), np.concatenate([[True], ~same])[several]
        size = BLOCK
        while len(open_):
            # a class is named by its first place in the array; blocks found once have none
            first = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            count = np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]
            kept = count > 1
            open_, first, count = open_[kept], first[kept], count[kept]
            at = self.places[open_]
            rank = np.full(n + 1, -1, np.int32)
            rank[at] = first
            self.classes.append(rank)
            aligned = at % size == 0
            self.blocks.append((at[aligned], first[aligned].astype(np.int64), (first + count)[aligned].astype(np.int64)))
            following = rank[np.minimum(at + size, n)]
            order = np.lexsort((following, first))
            self.places[open_] = at[order]
            first, following = first[order], following[order]
            new = np.concatenate([[True], (first[1:] != first[:-1]) | (following[1:] != following[:-1])])[: len(first)] | (following < 0)
            size *= 2

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many letters from ``a`` and ``b`` on (step 1), or before them (step -1), are equal; a < b."""
        n, out = len(self.letters), np.zeros(len(a), np.int64)
        for k in reversed(range(-1, len(self.classes))):
            size = BLOCK << k if k >= 0 else 1
            rest = np.arange(len(a))
            while len(rest):
                move = out[rest] if step > 0 else -out[rest] - size
                i, j = a[rest] + move, b[rest] + move
                inside = (i >= 0) & (j < n)
                i, j, rest = i[inside], j[inside], rest[inside]
                same = self.letters[i] == self.letters[j] if k < 0 else (self.classes[k][i] >= 0) & (self.classes[k][i] == self.classes[k][j])
                rest = rest[same]
                out[rest] += size
        return out


def candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances such that every run holds one of the places and has that distance as its period."""
    tree, n = WaveletTree(suffixes.places, len(suffixes.letters)), len(suffixes.letters)
    found = []
    for k, (at, start, end) in enumerate(suffixes.blocks):
        size = BLOCK << k
        if k == 0:  # periods up to the smallest block: its next copy
            before = tree.below(start, end, at + 1)
            more = before < end - start
            found.append((at[more], tree.smallest(start[more], end[more], before[more]) - at[more]))
        low, high = tree.below(start, end, np.minimum(at + size, n)), tree.below(start, end, np.minimum(at + 2 * size, n))
        some = high > low
        at, start, end, low, high = at[some], start[some], end[some], low[some], high[some]
        first, last = tree.smallest(start, end, low), tree.smallest(start, end, high - 1)
        found += [(at, first - at), (at, last - at)]
        many = high - low > 2
        at, first = at[many], first[many]
        gap = tree.smallest(start[many], end[many], low[many] + 1) - first
        # the block itself repeats after each gap: a run's period moves the ends of that repetition
        for step in (1, -1):
            found.append((at, first - at + step * (suffixes.agree(first, first + gap, step) - suffixes.agree(at, at + gap, step))))
    place, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    fits = (period > 0) & (place + period < n)
    return place[fits], period[fits]


def find_runs(letters: np.ndarray, copies: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``copies`` periods and ``3 * BLOCK`` letters."""
    suffixes = Suffixes(letters)
    at, period = candidates(suffixes)
    start = at - suffixes.agree(at, at + period, -1)
    length = at + period + suffixes.agree(at, at + period, 1) - start
    fits = length >= np.maximum(3 * BLOCK, copies * period)
    found = np.unique(np.stack([start[fits], length[fits], period[fits]]), axis=1)
    new = np.concatenate([[True], (found[:2, 1:] != found[:2, :-1]).any(axis=0)])[: found.shape[1]]  # multiples of a period give the same run
    return tuple(found[:, new])


def collapse_runs(texts: DataFrame, text: str = "text", copies: int = 3) -> DataFrame:
    """Find periodic runs of words, and reduce each to its first period.

    Adds ``runs`` (start, length and period in words, by start and period) and replaces the text by
    its words that stay, joined by one blank. Runs are at least 24 words and ``copies`` (three or
    more) periods long. Null texts stay null and, like empty ones, have no runs.
    """
    if copies < 3:
        raise ValueError("runs shorter than three periods are not searched for")
    texts = texts.drop("runs")
    own = texts.columns

    def collapse(batches):
        for batch, data, rows in pieces(batches, text):
            words = find_words(data, rows)
            row = words.row
            # the same word differs between texts, so nothing repeats across them
            letters = mix(hash_ranges(data, words.starts, words.ends) + row.astype(U64) * U64(0xD1342543DE82EF95))
            start, length, period = find_runs(letters, copies)
            edge = np.zeros(len(row) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            stays = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
            order = np.lexsort((period, start))
            start, length, period = start[order], length[order], period[order]
            columns = list(batch.columns)
            columns[own.index(text)] = join_words(data, words, stays, rows, columns[own.index(text)])
            values = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[row[start]], length, period)], RUN.names)
            yield pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()), values)], [*own, "runs"])

    return texts.mapInArrow(collapse, T.StructType([*texts.schema, T.StructField("runs", T.ArrayType(RUN))]))

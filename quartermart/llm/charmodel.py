"""Character-level context models shared by the language, URL and perplexity operators.

Bytes fold into 64 symbols (letters without case, digits, common marks, white space, and fifteen
classes of non-ASCII bytes), so a model of three symbols of context has at most 64**4 entries per
label, however large the corpus. Spark counts the 4-symbol grams; the driver turns the bounded
counts into cost tables, which tasks use to score whole texts by array look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.llm.text import pieces

MARKS = ".,'-/:?=&#@_|;!\"("


def _symbols() -> np.ndarray:
    code = np.full(256, 48, np.uint8)  # rare ASCII marks and control characters
    for c in range(26):
        code[65 + c] = code[97 + c] = 1 + c
    code[[9, 10, 11, 12, 13, 32]] = 27
    for c in range(10):
        code[48 + c] = 28 + c % 4
    for i, c in enumerate(MARKS[:16]):
        code[ord(c)] = 32 + i
    for b in range(128, 256):
        code[b] = 49 + (b & 15) % 15
    return code


#: Symbol 1 to 63 of each byte; 0 stands before a text's start.
SYMBOL = _symbols()
GRAMS = 1 << 24
CONTEXTS = 1 << 18


def gram_codes(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each byte, its symbol (lowest 6 bits) and the three before it in the same text."""
    last = SYMBOL[data].astype(np.uint32)
    code, at = last.copy(), rows[:-1][rows[:-1] < len(data)]
    for k in (6, 12, 18):
        last = np.concatenate([np.zeros(1, np.uint32), last[:-1]]) if len(last) else last
        last[at] = 0
        code |= last << np.uint32(k)
    return code


def _counter(label: str, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        names: dict[str, int] = {}
        held, size = [], 0

        def merged():
            keys, n = np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held])
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[first], np.add.reduceat(n, first)

        for batch, data, rows in pieces(batches, text):
            if not len(data):
                continue
            ids = np.array([names.setdefault(x, len(names)) for x in batch.column(batch.schema.get_field_index(label)).to_pylist()])
            codes = gram_codes(data, rows)
            by = np.repeat(ids, np.diff(rows))
            for i in np.unique(ids):
                keys, n = np.unique(codes[by == i], return_counts=True)
                held.append((keys.astype(np.int64) | int(i) << 24, n))
                size += len(keys)
            if size > 1 << 23:
                held = [merged()]
                size = len(held[0][0]) // 2
        if held:
            keys, n = merged()
            label_of = pa.array(list(names), pa.string())
            for a in range(0, len(keys), 1 << 16):
                k = keys[a : a + (1 << 16)]
                yield pa.record_batch([label_of.take(pa.array(k >> 24)), pa.array((k & (GRAMS - 1)).astype(np.int32)), pa.array(n[a : a + (1 << 16)])], ["label", "gram", "n"])

    return count


def count_grams(texts: DataFrame, label: str, text: str = "text") -> DataFrame:
    """Count the 4-symbol grams of all texts per label: ``label, gram, n``."""
    found = texts.select(label, text).where(F.col(label).isNotNull() & F.col(text).isNotNull())
    return found.mapInArrow(_counter(label, text), "label string, gram int, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


def label_groups(counts: DataFrame, most: int = 64, cells: int = 1 << 26) -> list[list[str]]:
    """All labels in groups that one task can score: at most ``most`` labels, and ``cells`` costs of grams for the group.

    A group always has at least one label, whose costs number 64**4 at most.
    """
    groups, grams = [], 0
    for label, own in sorted(tuple(r) for r in counts.groupBy("label").count().collect()):  # one row per label
        if not groups or len(groups[-1]) == most or (grams + own) * (len(groups[-1]) + 1) > cells:
            groups.append([])
            grams = 0
        groups[-1].append(label)
        grams += own
    return groups


def fetch_counts(counts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Bring the counts of each label to the driver as sorted gram and count arrays.

    At most 64**4 grams exist per label; callers bound the number of labels.
    """
    got = counts.toArrow()
    label = got.column("label").combine_chunks().dictionary_encode()
    label = label.combine_chunks() if isinstance(label, pa.ChunkedArray) else label
    of, grams, n = np.asarray(label.indices), got.column("gram").to_numpy(), got.column("n").to_numpy()
    out = {}
    for i, name in enumerate(label.dictionary.to_pylist()):
        own = np.flatnonzero(of == i)
        own = own[np.argsort(grams[own])]
        out[name] = grams[own].astype(np.int64), n[own].astype(np.float64)
    return dict(sorted(out.items()))


@dataclass
class Costs:
    """Bits to code a symbol after its context, for one label.

    ``lower``: after two symbols, for each of 64**3 grams. ``grams``, ``seen``: after three, where
    that gram was counted; elsewhere ``escape`` of the context plus ``lower``.
    """

    lower: np.ndarray
    escape: np.ndarray
    grams: np.ndarray
    seen: np.ndarray


#: (counts of grams, total and distinct grams of each one's context, probability one level lower) -> probability
Seen = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def escape_costs(grams: np.ndarray, n: np.ndarray, seen: Seen) -> Costs:
    """Cost tables of a context tree that leaves a context with probability distinct / (total + distinct)."""
    lower = np.full(1, 1 / 64)
    for depth in range(4):
        size = 64 ** (depth + 1)
        if depth < 3:
            count = np.bincount(grams % size, n, size)
            own = np.flatnonzero(count)
            count = count[own]
        else:
            own, count = grams, n
        total = np.bincount(own >> 6, count, size // 64)
        kinds = np.bincount(own >> 6, minlength=size // 64).astype(float)
        leave = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        below = lower[own % (size // 64)] if depth else np.full(len(own), 1 / 64)
        p = seen(count, total[own >> 6], kinds[own >> 6], below)
        if depth == 3:
            return Costs(-np.log2(lower), -np.log2(leave), own, -np.log2(p))
        full = np.repeat(leave, 64) * (np.tile(lower, 64) if depth else 1 / 64)
        full[own] = p
        lower = full
    raise AssertionError


class Scorer:
    """Scores texts under several labels' models at once; small enough to broadcast."""

    def __init__(self, models: dict[str, Costs]):
        self.labels = list(models)
        self.grams = np.unique(np.concatenate([m.grams for m in models.values()]))
        # 64**3 entries for each label, as 4-byte floats
        self.lower = np.stack([m.lower for m in models.values()], 1).astype(np.float32)
        self.escape = np.stack([m.escape for m in models.values()], 1).astype(np.float32)
        self.seen = self.escape[self.grams >> 6] + self.lower[self.grams & (CONTEXTS - 1)]
        for i, m in enumerate(models.values()):
            self.seen[np.searchsorted(self.grams, m.grams), i] = m.seen
        self.index = None

    def __getstate__(self):
        return self.__dict__ | {"index": None}

    def place(self, codes: np.ndarray) -> np.ndarray:
        """Where each gram stands in ``grams``; -1 for those not counted."""
        if self.index is None:
            self.index = np.full(GRAMS, -1, np.int32)
            self.index[self.grams] = np.arange(len(self.grams), dtype=np.int32)
        return self.index[codes]

    def own_bits(self, data: np.ndarray, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Total cost in bits of each text under its own label, given by number."""
        out = np.zeros(len(rows) - 1)
        if len(data):
            codes, by = gram_codes(data, rows), np.repeat(label, np.diff(rows))
            at = self.place(codes)
            cost = self.seen[at, by]
            new = np.flatnonzero(at < 0)
            cost[new] = self.escape[codes[new] >> np.uint32(6), by[new]] + self.lower[codes[new] & np.uint32(CONTEXTS - 1), by[new]]
            full = np.flatnonzero(np.diff(rows))
            out[full] = np.add.reduceat(cost, rows[:-1][full], dtype=np.float64)
        return out

    def bits(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Total cost in bits of each text under each label."""
        out = np.zeros((len(rows) - 1, len(self.labels)))
        if len(data):
            codes = gram_codes(data, rows)
            at = self.place(codes)
            cost = self.seen[at]
            new = np.flatnonzero(at < 0)
            cost[new] = self.escape[codes[new] >> np.uint32(6)] + self.lower[codes[new] & np.uint32(CONTEXTS - 1)]
            full = np.flatnonzero(np.diff(rows))
            out[full] = np.add.reduceat(cost, rows[:-1][full], axis=0, dtype=np.float64)
        return out

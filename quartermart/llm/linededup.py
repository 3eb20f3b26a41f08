"""Line deduplication through a sharded minimal perfect hash.

A line that several documents hold stays only in the document with the smallest id. The hashes of
such lines are dealt into shards; each shard has a minimal perfect hash, which numbers its lines
without storing them, and arrays with a fingerprint, a count and the keeper's id at those numbers.
Documents send their line hashes to the shards in blocks and read the arrays, so no line text and
no list of a line's documents ever meets in a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.perplexity import line_hashes
from quartermart.llm.store import stored
from quartermart.llm.text import FOLDED, U64, find_words, free_name, hash_ranges, kept_texts, listed, mix, pieces

#: Lines in a shard's index, and line hashes that read it at once, on average.
SHARD = 1 << 16
BLOCK = 1 << 18


class PerfectHash:
    """Numbers n distinct 64-bit keys 0 to n-1 in about four bits a key.

    Each level has a bit for every place that exactly one key falls on; keys that collide go on to
    the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(x) - x for x in levels]
        self.before = np.concatenate([[0], np.cumsum([x.sum() for x in levels])]).astype(np.int64)

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + U64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % U64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(64, 2 * len(keys))
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not built in, any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for i, bits in enumerate(self.levels):
            at = self.place(keys[rest], i, len(bits))
            hit = bits[at]
            out[rest[hit]] = self.before[i] + self.ranks[i][at[hit]]
            rest = rest[~hit]
        return out

    def pack(self) -> tuple[list[int], bytes]:
        return [len(x) for x in self.levels], b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def unpack(cls, sizes: list[int], packed: bytes) -> PerfectHash:
        levels, at = [], 0
        for n in sizes:
            size = (n + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8, size, at), count=n).astype(bool))
            at += size
        return cls(levels)


def line_keys(data: np.ndarray, rows: np.ndarray, min_length: int):
    """Lines' start, end and document; hash and second hash of the key; whether the key is long enough.

    The key is the line without white space at its ends and with A-Z lower-cased.
    """
    starts, ends, row = line_hashes(data, rows)
    words = find_words(data, rows)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    own = np.flatnonzero(last > first)
    a, b = words.starts[first[own]], words.ends[last[own] - 1]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = np.zeros(len(starts), bool)
    long[own] = points[b] - points[a] >= min_length
    h1, h2 = np.zeros(len(starts), U64), np.zeros(len(starts), U64)
    h1[own], h2[own] = hash_ranges(data, a, b, FOLDED), hash_ranges(data, a, b, FOLDED, 1)
    return starts, ends, row, h1, h2, long


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 10) -> DataFrame:
    """Remove lines that a document with a smaller ``key`` also holds; add ``n_lines`` and ``n_dropped``.

    Lines are split at ``\\n`` and compared without white space at their ends and without A-Z case;
    those shorter than ``min_length`` characters stay. A document keeps all its copies of the lines
    it keeps. Null and empty texts have one empty line and stay as they are. Rows with the same key
    count as one document; rows with a null key keep all their lines and remove none.
    """
    docs = docs.drop("n_lines", "n_dropped")
    id_type = docs.schema[key].dataType

    def hashed(batches):
        for batch, data, rows in pieces(batches, text):
            _, _, row, h1, h2, long = line_keys(data, rows, min_length)
            at = np.flatnonzero(long)
            at = at[np.unique(mix(h1[at] ^ (row[at].astype(U64) * U64(0xD1342543DE82EF95))), return_index=True)[1]]
            yield pa.record_batch([batch.column(0).take(pa.array(row[at])), pa.array(h1[at].view(np.int64)), pa.array(h2[at].view(np.int64))], ["id", "h1", "h2"])

    held = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    text_name, text = text, "text"
    lines = stored(held.mapInArrow(hashed, T.StructType([T.StructField("id", id_type), T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType())])), "lines")
    repeated = stored(lines.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.max("id").alias("other"), F.count("*").alias("n")).where("keeper != other").drop("other"), "repeated-lines")
    text = text_name

    shards = max(1, -(-repeated.count() // SHARD))
    probes = max(1, lines.count() // shards)
    shard = F.pmod("h1", F.lit(shards)).cast("int")

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = pdf["h1"].to_numpy().view(U64), pdf["h2"].to_numpy().view(U64)
        keys = h1 ^ mix(h2)
        table = PerfectHash.build(keys)
        order = np.argsort(table.number(keys))
        sizes, bits = table.pack()
        prints, counts = h2[order].astype("<u8"), np.minimum(pdf["n"].to_numpy()[order], 2**32 - 1).astype("<u4")
        blocks = -(-(probes + int(pdf["n"].sum())) // BLOCK)
        return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "blocks": blocks, "sizes": [sizes], "bits": [bits], "prints": [prints.tobytes()], "counts": [counts.tobytes()], "keepers": [list(pdf["keeper"].iloc[order])]})

    layout = T.StructType.fromDDL("shard int, blocks int, sizes array<long>, bits binary, prints binary, counts binary").add("keepers", T.ArrayType(id_type))
    indexes = stored(repeated.withColumn("shard", shard).groupBy("shard").applyInPandas(index, layout), "line-index")

    def probe(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"id": [], "h1": []})
        entry = found.iloc[0]
        h1, h2 = asked["h1"].to_numpy().view(U64), asked["h2"].to_numpy().view(U64)
        at = PerfectHash.unpack(entry["sizes"], entry["bits"]).number(h1 ^ mix(h2))
        prints, counts = np.frombuffer(entry["prints"], "<u8"), np.frombuffer(entry["counts"], "<u4")
        same = (at >= 0) & (prints[at] == h2) & (counts[at] > 1)
        keepers = np.asarray(entry["keepers"], dtype=object if asked["id"].dtype == object else asked["id"].dtype)
        lost = same & (keepers[at] != asked["id"].to_numpy())
        return asked.loc[lost, ["id", "h1"]]

    # one row for every SHARD lines, so a small table; hot lines spread over their shard's blocks
    sizes = F.broadcast(indexes.select("shard", "blocks"))
    asked = lines.withColumn("shard", shard).join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("id", "h1"), F.col("blocks")).cast("int")).select("id", "h1", "h2", "shard", "block")
    copies = indexes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dropped = asked.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInPandas(probe, T.StructType([T.StructField("id", id_type), T.StructField("h1", T.LongType())]))
    lists = dropped.groupBy("id").agg(F.collect_list("h1").alias("lost"))  # at most a document's own lines

    own = docs.columns
    id_name, lost_name = free_name(own, "line_owner"), free_name(own, "lost_lines")
    joined = docs.join(lists.select(F.col("id").alias(id_name), F.col("lost").alias(lost_name)), F.col(key) == F.col(id_name), "left").drop(id_name)

    def rewrite(batches):
        for batch, data, rows in pieces(batches, text):
            starts, ends, row, h1, _, long = line_keys(data, rows, min_length)
            stays = ~(long & listed(h1, row, batch.column(len(own))))
            keep = np.zeros(len(data) + 1, np.int8)
            np.add.at(keep, starts[stays], 1)
            np.add.at(keep, ends[stays], -1)
            keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
            at = np.flatnonzero(stays)
            later = at[1:][row[at[1:]] == row[at[:-1]]]
            keep[starts[later] - 1] = True  # the break before each line but the first that stays
            n = np.bincount(row, minlength=len(rows) - 1)
            columns = list(batch.columns[: len(own)])
            columns[own.index(text)] = kept_texts(data, keep, rows, columns[own.index(text)])
            yield pa.record_batch([*columns, pa.array(n), pa.array(n - np.bincount(row[stays], minlength=len(rows) - 1))], [*own, "n_lines", "n_dropped"])

    return joined.mapInArrow(rewrite, T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))

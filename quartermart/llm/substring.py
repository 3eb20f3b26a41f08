"""Substring deduplication: long passages stay only where they first occur.

A window is 20 consecutive words. Comparing all windows of a corpus exactly would shuffle each word
once; nearly all windows are unique, so a count-min sketch sorts them out first. Of each window's
ten-word runs the one with the smallest hash is its anchor. Equal windows have equal anchors, so an
anchor's count is never below its window's, and neighbouring windows mostly share one, so there are
far fewer anchors to count. Partitions sketch their anchors, the sketches are added up, and a
second pass groups exactly those windows whose anchor may have occurred twice. None is lost; the
sketch's size only decides how many unique windows are grouped in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.perplexity import repeats
from quartermart.llm.store import stored
from quartermart.llm.text import U64, find_words, free_name, hash_ranges, join_words, listed, mix, pieces, window_hashes, within

#: Cells in a section of a sketch row, the unit in which sketches are added up.
SECTION = 1 << 19
#: Sections that reach the driver at once when a sketch is fetched, on average.
FETCHED = 16
#: Anchors or windows that a task holds before it passes them on.
HELD = 1 << 22


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchored(hashes: np.ndarray, row: np.ndarray, size: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each window lies in one document, its anchor, and the anchors at the places they occur."""
    if len(hashes) < size:
        return np.zeros(0, bool), np.zeros(0, U64), np.zeros(0, U64)
    runs, width = window_hashes(hashes, run), size - run + 1
    inside = within(row, size)
    least = sliding(np.minimum, runs, width)
    padded = np.zeros(len(least) + 2 * (width - 1), U64)
    padded[width - 1 : width - 1 + len(least)] = np.where(inside, least, U64(0))
    return inside, least, runs[runs == sliding(np.maximum, padded, width)]


def may_repeat(bits: np.ndarray, level: int, keys: np.ndarray) -> np.ndarray:
    """Whether a row of the sketch has each key's bit set."""
    cell = (keys >> U64(32 * level)) & U64(8 * len(bits) - 1)
    return ((bits[cell >> U64(3)] >> (U64(7) - (cell & U64(7))).astype(np.uint8)) & 1).astype(bool)


def sketch_repeats(docs: DataFrame, text: str, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], cells: int, levels: int = 2) -> list[np.ndarray]:
    """Rows of ``cells`` bits, each set where keys of the texts may have occurred at least twice."""

    def sections(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(found)
        for level in range(levels):
            own, n = np.unique((keys >> U64(32 * level)) & U64(cells - 1), return_counts=True)
            code = (own.astype(np.uint32) % np.uint32(SECTION)) << np.uint32(1) | (n > 1)
            edges = np.searchsorted(own, np.arange(0, cells + 1, SECTION, dtype=U64))
            full = np.flatnonzero(np.diff(edges))
            yield pa.record_batch(
                [pa.array(full + level * (cells // SECTION), pa.int32()), pa.array([code[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary())], ["section", "cells"]
            )

    def count(batches):
        held, n = [], 0
        for _, data, rows in pieces(batches, text):
            found = keys_of(data, rows)
            held.append(found)
            n += len(found)
            if n > HELD:
                yield from sections(held)
                held, n = [], 0
        if n:
            yield from sections(held)

    def add(batches):
        at, seen = None, None
        for batch in batches:
            for section, codes in zip(batch.column(0).to_pylist(), batch.column(1)):
                if section != at:
                    if at is not None:
                        yield pa.record_batch([pa.array([at], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())], ["section", "bits"])
                    at, seen = section, np.zeros(SECTION, np.uint8)
                code = np.frombuffer(codes.as_buffer(), np.uint32)
                own = code >> np.uint32(1)
                seen[own] = np.minimum(seen[own] + 1 + (code & np.uint32(1)).astype(np.uint8), 2)
        if at is not None:
            yield pa.record_batch([pa.array([at], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())], ["section", "bits"])

    partial = docs.select(text).mapInArrow(count, "section int, cells binary")
    parts = -(-levels * cells // (SECTION * FETCHED))
    merged = partial.repartition(parts, "section").sortWithinPartitions("section").mapInArrow(add, "section int, bits binary")
    rows = np.zeros((levels, cells // 8), np.uint8)
    flat = rows.reshape(-1, SECTION // 8)
    for r in merged.toLocalIterator():  # levels * cells / 8 bytes in all
        flat[r["section"]] = np.frombuffer(r["bits"], np.uint8)
    return list(rows)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20, run: int = 10, cells: int = 1 << 27) -> DataFrame:
    """Remove every word covered by a ``size``-word window that also starts earlier.

    Earlier means in a document with a smaller ``key``, or earlier in the same document; windows are
    judged on the input. ``text`` becomes the words that stay, joined by one blank; ``n_words`` and
    ``n_removed`` are added. Null texts stay null and have no words. Rows with the same key count as
    one document and do not remove each other's words; rows with a null key lose only what they
    repeat themselves. ``cells`` must be a power of two, at least SECTION; tasks hold cells / 4 bytes.
    """
    docs = docs.drop("n_words", "n_removed")
    id_type = docs.schema[key].dataType

    def anchors(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        words = find_words(data, rows)
        return anchored(hash_ranges(data, words.starts, words.ends), words.row, size, run)[2]

    sketch = docs.sparkSession.sparkContext.broadcast(sketch_repeats(docs, text, anchors, cells))

    def suspects(data: np.ndarray, rows: np.ndarray):
        """Words, their documents, and start and hash of each window that may be repeated."""
        words = find_words(data, rows)
        row, hashes = words.row, hash_ranges(data, words.starts, words.ends)
        inside, anchor, _ = anchored(hashes, row, size, run)
        for level, bits in enumerate(sketch.value):
            inside = inside & may_repeat(bits, level, anchor)
        at = np.flatnonzero(inside)
        return words, row, at, window_hashes(hashes, size)[at]

    def contest(batches):
        """Per document the windows a smaller key of the same task holds (lost), and the others (open)."""

        def settle(ids, of, hashes):
            ids, of, hashes = pa.concat_arrays(ids), np.concatenate(of), np.concatenate(hashes)
            names, rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
            rank = rank[of]
            order = np.lexsort((rank, hashes))
            rank, hashes = rank[order], hashes[order]
            same = hashes[1:] == hashes[:-1]
            new = np.concatenate([[True], ~(same & (rank[1:] == rank[:-1]))])
            lost = np.concatenate([[False], same])[new]
            rank, hashes = rank[new], hashes[new].view(np.int64)
            columns = []
            for own in (lost, ~lost):
                by = np.argsort(rank[own], kind="stable")
                edges = np.searchsorted(rank[own][by], np.arange(len(names) + 1))
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes[own][by])))
            table = pa.record_batch([pa.array(names, ids.type), *columns], ["id", "lost", "open"])
            for a in range(0, table.num_rows, 256):
                yield table.slice(a, 256)

        ids, of, hashes, rows_held, n = [], [], [], 0, 0
        for batch, data, rows in pieces(batches):
            _, row, at, found = suspects(data, rows)
            if len(at):
                ids.append(batch.column(0))
                of.append(row[at] + rows_held)
                hashes.append(found)
                rows_held += batch.num_rows
                n += len(at)
            if n > HELD:
                yield from settle(ids, of, hashes)
                ids, of, hashes, rows_held, n = [], [], [], 0, 0
        if n:
            yield from settle(ids, of, hashes)

    hashes_type = T.ArrayType(T.LongType())
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    windows = stored(named.mapInArrow(contest, T.StructType([T.StructField("id", id_type), T.StructField("lost", hashes_type), T.StructField("open", hashes_type)])), "windows")
    # a window comes here at most once from each task (or HELD windows), however many documents hold it
    keeper = windows.select("id", F.explode("open").alias("hash")).withColumn("place", F.rank().over(W.partitionBy("hash").orderBy("id")))
    beaten = keeper.where("place > 1").groupBy("id").agg(F.collect_list("hash").alias("lost"))
    lost = windows.where(F.size("lost") > 0).select("id", "lost").unionByName(beaten).groupBy("id").agg(F.flatten(F.collect_list("lost")).alias("lost"))

    own = docs.columns
    id_name, lost_name = free_name(own, "window_owner"), free_name(own, "lost_windows")
    joined = docs.join(lost.select(F.col("id").alias(id_name), F.col("lost").alias(lost_name)), F.col(key) == F.col(id_name), "left").drop(id_name)

    def rewrite(batches):
        for batch, data, rows in pieces(batches, text):
            words, row, at, found = suspects(data, rows)
            again = repeats(mix(found ^ (row[at].astype(U64) * U64(0xD1342543DE82EF95))))[1]
            gone = at[again | listed(found, row[at], batch.column(len(own)))]
            edge = np.zeros(len(row) + 1, np.int64)
            np.add.at(edge, gone, 1)
            np.add.at(edge, gone + size, -1)
            stays = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
            n = np.diff(words.first)
            columns = list(batch.columns[: len(own)])
            columns[own.index(text)] = join_words(data, words, stays, rows, columns[own.index(text)])
            yield pa.record_batch([*columns, pa.array(n), pa.array(n - np.bincount(row[stays], minlength=len(n)))], [*own, "n_words", "n_removed"])

    return joined.mapInArrow(rewrite, T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))

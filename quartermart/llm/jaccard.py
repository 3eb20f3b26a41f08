"""Near-duplicate groups by an exact set-similarity join on word shingles.

Two documents link when their sets of 4-word shingles have a Jaccard similarity of at least 0.85.
Such sets differ in few shingles, so they share one among the first of each set in a common order,
rarest first. Two sketches give that order: bits tell most shingles that occur only once, which need
no index at all and bound how much of a set any other can share, and counts tell frequent ones. Rare shingles are indexed one by one. A
prefix that runs into frequent ones is extended, and those are indexed in pairs within small classes:
documents made of common passages share many frequent shingles but seldom the same pairs.

Documents with equal sets are one entry from the start. In each index bucket all members are first
compared with the most central one alone, which settles groups of near copies without comparing all
their pairs; only members still in different groups go on to further comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.components import components
from quartermart.llm.store import stored
from quartermart.llm.substring import may_repeat, sketch_repeats
from quartermart.llm.text import FOLDED, U64, find_words, hash_ranges, lists, mix, pieces, window_hashes, within

#: Counters of the shingle sketch, and those in one section, the unit in which sketches are added up.
COUNTERS = 1 << 20
SECTION = 1 << 14


def shingles(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle; a document of fewer than ``size`` words is one shingle."""
    words = find_words(data, rows)
    hashes, row = hash_ranges(data, words.starts, words.ends, FOLDED), words.row
    at = np.flatnonzero(within(row, size))
    of, found = [row[at]], [window_hashes(hashes, size)[at]]
    n = np.diff(words.first)
    for few in range(1, size):
        short = np.flatnonzero(n == few)
        if len(short):
            of.append(short)
            found.append(mix(window_hashes(hashes, few)[words.first[short]] + U64(few)))
    return np.concatenate(of), np.concatenate(found)


def distinct(of: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles."""
    _, first = np.unique(mix(found ^ (of.astype(U64) * U64(0xD1342543DE82EF95))), return_index=True)
    return of[first], found[first]


def count_sketch(docs: DataFrame, size: int) -> np.ndarray:
    """Counts of shingle hashes modulo COUNTERS: never below a shingle's own count."""

    def count(batches):
        seen = np.zeros(COUNTERS, np.uint32)
        for _, data, rows in pieces(batches):
            seen += np.bincount((shingles(data, rows, size)[1] & U64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        for i, part in enumerate(seen.reshape(-1, SECTION)):
            if part.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["section", "counts"])

    def add(batches: Iterator[pa.RecordBatch]):
        at, seen = None, None
        for batch in batches:
            for section, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if section != at:
                    if at is not None:
                        yield pa.record_batch([pa.array([at], pa.int32()), pa.array([seen.tobytes()], pa.binary())], ["section", "counts"])
                    at, seen = section, np.zeros(SECTION, np.int64)
                seen += np.frombuffer(part.as_buffer(), np.uint32)
        if at is not None:
            yield pa.record_batch([pa.array([at], pa.int32()), pa.array([seen.tobytes()], pa.binary())], ["section", "counts"])

    merged = docs.select("text").mapInArrow(count, "section int, counts binary").repartition(COUNTERS // SECTION // 8, "section").sortWithinPartitions("section").mapInArrow(add, "section int, counts binary")
    out = np.zeros(COUNTERS, np.int64)
    for r in merged.toLocalIterator():  # COUNTERS numbers in all
        out[r["section"] * SECTION : (r["section"] + 1) * SECTION] = np.frombuffer(r["counts"], np.int64)
    return out


def pair_signatures(frequent: np.ndarray, needed: int, bands: set[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of frequent shingles to index, for each size band, and how much was reached before each.

    Within a band, hashes deal shingles into classes. Removing shingles from a class of c leaves a
    pair unless c-1 are gone, so the prefix grows until its classes' sizes less one add up to ``needed``.
    """
    out = []
    for band in bands:
        classes = max(1, (1 << band) // 16)
        own = (frequent >> U64(7)) % U64(classes)
        order = np.argsort(own, kind="stable")
        starts = np.concatenate([[True], own[order][1:] != own[order][:-1]])
        first = np.zeros(len(own), bool)
        first[order[starts]] = True  # the first of each class adds nothing
        reached = np.cumsum(~first)
        length = int(np.searchsorted(reached, needed)) + 1
        order = np.argsort(own[:length], kind="stable")
        members, kind, reached = frequent[order], own[order], (reached - ~first)[order]
        step = 1
        while step < len(kind) and (same := kind[step:] == kind[:-step]).any():
            a, b = members[:-step][same], members[step:][same]
            out.append((mix(np.minimum(a, b) + mix(np.maximum(a, b) + U64(band))), np.maximum(reached[:-step][same], reached[step:][same])))
            step += 1
    return out


def similarity_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85, cells: int = 1 << 28) -> DataFrame:
    """Per document its number of distinct shingles ``n_shingles`` and ``component``.

    ``component`` is the smallest key reachable over links, the document itself included. Words are
    compared without A-Z case. Null and empty texts have an empty set and link with nothing. Rows
    with a null key are left out; rows that repeat a key give one row each and link as any of their
    texts do. ``cells`` bits (a power of two) tell shingles that occur once; tasks hold cells / 8 bytes.
    """
    named = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    id_field = T.StructField("id", named.schema["id"].dataType)
    counts = count_sketch(named, size)
    usual = counts.mean()
    frequent = int(usual + 6 * usual**0.5 + 16)
    repeated = sketch_repeats(named, "text", lambda data, rows: shingles(data, rows, size)[1], cells, levels=1)[0]
    sketch = docs.sparkSession.sparkContext.broadcast((np.minimum(counts, (1 << 31) - 1).astype(np.int32), repeated))
    del counts, repeated

    def index(batches):
        for batch, data, rows in pieces(batches):
            of, found = distinct(*shingles(data, rows, size))
            count = sketch.value[0][(found & U64(COUNTERS - 1)).astype(np.int64)].astype(np.int64)
            count[~may_repeat(sketch.value[1], 0, found)] = 0  # surely in no other text
            order = np.lexsort(((count.astype(U64) << U64(32)) | (found >> U64(32)), of))
            of, found, count = of[order], found[order], count[order]
            edges = np.searchsorted(of, np.arange(batch.num_rows + 1))
            n = np.diff(edges)
            marks = [np.diff(np.concatenate([np.zeros(1, U64), np.cumsum(m)])[edges]).view(np.int64) for m in (found, mix(found + U64(1)))]
            central = np.diff(np.concatenate([[0], np.cumsum(np.minimum(count, 1 << 20))])[edges]) / np.maximum(n, 1)
            apart = n - -(-n * percent // 100)  # shingles that a similar set may lack
            rare = np.bincount(of[count <= frequent], minlength=len(n))
            place = np.arange(len(of)) - edges[of]
            single = place < np.minimum(apart + 1, rare)[of]
            single &= count > 0
            most = np.bincount(of[count > 0], minlength=len(n))  # what any other set can share
            hopeless = 100 * most < percent * n
            single &= ~hopeless[of]
            first = np.concatenate([[0], np.cumsum(single)])[edges]
            signatures, places, edge = found[single], place[single], first
            extended = np.flatnonzero((rare < apart + 1) & (n > 1) & ~hopeless)
            if len(extended):
                split, places = np.split(signatures, first[1:-1]), np.split(places, first[1:-1])
                for i in extended:
                    least = -(-int(n[i]) * percent // 100)
                    bands = {least.bit_length() - 1, int(n[i]).bit_length() - 1}
                    paired = pair_signatures(found[edges[i] + rare[i] : edges[i + 1]], int(apart[i] + 1 - rare[i]), bands)
                    split[i] = np.concatenate([split[i], *(x for x, _ in paired)])
                    places[i] = np.concatenate([places[i], *(rare[i] + x for _, x in paired)])
                signatures, places, edge = np.concatenate(split), np.concatenate(places), np.concatenate([[0], np.cumsum([len(x) for x in split])])
            yield pa.record_batch(
                [batch.column(0), pa.array(n), *map(pa.array, marks), pa.array(most), pa.array(-central), lists(signatures.view(np.int64), edge, pa.int64()), lists(places, edge, pa.int64())],
                ["id", "n", "mark1", "mark2", "most", "order", "signatures", "places"],
            )

    longs = [T.StructField(c, T.LongType()) for c in ("n", "mark1", "mark2", "most")]
    arrays = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("signatures", "places")]
    indexed = stored(named.mapInArrow(index, T.StructType([id_field, *longs, T.StructField("order", T.DoubleType()), *arrays])), "signatures")
    sketch.destroy()  # only the table just written needed it

    marks = ["n", "mark1", "mark2"]
    entries = indexed.where("n > 0").groupBy(*marks).agg(F.min("id").alias("id"), F.min("order").alias("order"), F.min("most").alias("most"), F.min_by(F.arrays_zip("signatures", "places"), "id").alias("signatures"))
    bucket = W.partitionBy("signature")
    postings = entries.select("id", "n", "most", "order", F.explode("signatures").alias("s")).select("id", "n", "most", "order", F.col("s.signatures").alias("signature"), F.col("s.places").alias("at"))
    shared = stored(postings.withColumn("members", F.count("*").over(bucket)).where("members > 1").drop("members"), "buckets")

    met = shared.select("id").distinct()
    sets = stored(_sets(named.join(met, "id", "left_semi"), size, id_field), "shingle-sets")
    groups = _settle(shared, sets, percent)
    own = indexed.groupBy(*marks).agg(F.min("id").alias("entry")).join(groups.withColumnRenamed("id", "entry"), "entry", "left")
    classes = own.select(*marks, F.coalesce("component", "entry").alias("component"))
    joined = indexed.select("id", *marks).join(classes, marks)
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def _sets(named: DataFrame, size: int, id_field: T.StructField) -> DataFrame:
    def collect(batches):
        for batch, data, rows in pieces(batches):
            of, found = distinct(*shingles(data, rows, size))
            order = np.argsort(of, kind="stable")
            edges = np.searchsorted(of[order], np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column(0), lists(found[order].view(np.int64), edges, pa.int64())], ["id", "shingles"])

    return named.mapInArrow(collect, T.StructType([id_field, T.StructField("shingles", T.ArrayType(T.LongType()))]))


def _settle(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components over all links between members of a common bucket.

    Pairs are compared only where sizes and places leave room for enough common shingles.
    Each round compares a bucket's first members (one, then 64 times as many each round) with all
    later ones in other components, then drops them: whatever links they have are known.
    """
    links, groups, leaders = None, None, 1
    members = members.withColumn("component", F.col("id"))
    while True:
        ranked = members.withColumn("place", F.row_number().over(W.partitionBy("signature").orderBy("order", "id")))
        first = ranked.where(F.col("place") <= leaders).select("signature", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("most").alias("most_a"), F.col("at").alias("at_a"), F.col("place").alias("place_a"), F.col("component").alias("component_a"))
        # of the entries that similar sets share, at least one stands so early in both that enough shingles can follow
        common = F.least("most", "most_a", F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a"))
        fits = (100 + percent) * common >= percent * (F.col("n") + F.col("n_a"))
        first = first.withColumnRenamed("signature", "signature_a")
        met = ranked.join(first, (F.col("signature") == F.col("signature_a")) & (F.col("place") > F.col("place_a")) & (F.col("component") != F.col("component_a")) & fits)
        pairs = met.select("a", F.col("id").alias("b")).distinct()
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        common = F.size(F.array_intersect("left", "right"))
        linked = both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")
        linked = stored(linked, "similar")
        if groups is None or linked.limit(1).count():
            links = linked if links is None else links.union(linked)
            groups = components(links)
        rest = ranked.where(F.col("place") > leaders).drop("place", "component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        kinds = W.partitionBy("signature")
        members = stored(rest.withColumns({"low": F.min("component").over(kinds), "high": F.max("component").over(kinds)}).where("low != high").drop("low", "high"), "buckets")
        if not members.limit(1).count():
            return groups
        leaders *= 64

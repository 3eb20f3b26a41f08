"""Mixing sources to target weights.

Each source's words are packed in a pseudo-random document order into blocks of fixed length. The
mix takes a set number of words from every source: the blocks to take are dealt to output shards by
multinomial draws, slot after slot runs through a pseudo-random permutation of the source's block
numbers, and blocks join slots by number. A source taken more than once starts a new permutation
after each full pass, so no block is taken a second time before every other was taken once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.store import stored
from quartermart.llm.text import U64, find_words, mix, pieces

WORD = r"[^\x20\x09-\x0D]+"


def permute(place: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of 0..size-1 for each seed, evaluated at single places.

    Four Feistel rounds permute the next power of four; places that land beyond ``size`` go round again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(U64)
    mask = (U64(1) << half) - U64(1)
    out, todo = place.astype(U64), np.arange(len(place))
    while len(todo):
        x, h, m = out[todo], half[todo], mask[todo]
        left, right = x >> h, x & m
        for k in range(4):
            left, right = right, left ^ (mix(right + seed[todo] + U64(k * 0x51ED2701)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(U64)]
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Words to take from each source: ``source_size`` in, ``target`` out.

    Weights repeat along the sources in code-point order, null last. The targets add up to ``share``
    times all words; a source stops at ``limit`` times its own size and the others take over the
    rest by weight. With sources ordered by the fill level at which they stop, that level follows
    from running sums.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    most, words = limit * F.col("source_size"), F.sum("source_size").over(W.partitionBy())
    fill = W.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(W.unboundedPreceding, -1)
    left = min(share, limit) * F.col("all_words") - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(fill.rowsBetween(W.currentRow, W.unboundedFollowing))
    levels = sizes.withColumn("weight", weight).withColumn("all_words", words).withColumn("level", level).withColumn("stops", most / F.col("weight") <= F.col("level"))
    final = F.max(F.when(~F.col("stops"), F.col("level"))).over(W.partitionBy())
    return levels.withColumn("target", F.when(F.col("stops") | final.isNull(), most).otherwise(F.col("weight") * final)).drop("level", "stops", "weight", "all_words")


class Mixture:
    """A mix of ``docs``: where each document lies in its source, and which blocks the mix takes.

    ``placed``: one row per document with its ``size`` in words and its ``start`` in the source's
    run of words, beside the source's ``source_size`` and ``target``. ``slots``: one row per block
    taken, with its output ``shard``, its ``slot`` among the source's, the ``block`` and the
    ``words`` of it that are taken (a source's last slot is cut to meet the target exactly). They grow
    with the corpus though they are derived from a few sources, so joins with them are hinted to merge:
    judged by the sources' size, Spark would broadcast them.

    A null text has no words; null sources form one source; repeated rows are documents of their own.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, block: int = 2048, shard_blocks: int = 4096, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0):
        self.block = block
        buckets = max(1, math.isqrt(docs.count()))
        size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
        sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"), size.alias("size")).withColumns(
            {"source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "bucket": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)), "version": F.xxhash64("text")}
        )
        totals = stored(sized.groupBy("source_key", "source", "bucket").agg(F.sum("size").alias("words")), "mix-sizes")
        sources = stored(source_targets(totals.groupBy("source_key", "source").agg(F.sum("words").alias("source_size")), weights, share, limit), "mix-sources")
        begin = F.coalesce(F.sum("words").over(W.partitionBy("source_key").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        offsets = totals.withColumn("begin", begin).join(sources.drop("source"), "source_key").drop("source", "words")
        own = W.partitionBy("source_key", "bucket").orderBy("doc_id", "size", "version")
        start = F.col("begin") + F.sum("size").over(own.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
        self.placed = sized.join(offsets, ["source_key", "bucket"]).withColumns({"start": start, "copy": F.row_number().over(own)}).drop("begin")
        self.slots = self._slots(sources, shard_blocks, seed)

    def _slots(self, sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
        block = self.block
        shards = max(1, math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / (block * shard_blocks)))

        def deal(batches):
            for pdf in batches:
                for name, size, target in zip(pdf["source_key"], pdf["source_size"], pdf["target"]):
                    take = round(target)
                    if not size or not take:
                        continue
                    passes, rest = divmod(take, size)
                    slots = passes * -(-size // block) + -(-rest // block)
                    own = int.from_bytes(hashlib.sha256(f"{seed}{name}".encode()).digest()[:8], "little")
                    n = np.random.default_rng(own).multinomial(slots, np.full(shards, 1 / shards))
                    yield pd.DataFrame({"source_key": name, "seed": np.uint64(own).astype(np.int64), "source_size": size, "take": take, "shard": np.arange(shards), "n": n, "first": np.cumsum(n) - n})

        dealt = sources.mapInPandas(deal, "source_key string, seed long, source_size long, take long, shard long, n long, first long").where("n > 0")
        slots = dealt.withColumn("slot", F.explode(F.expr("sequence(first, first + n - 1)"))).repartition("source_key", "slot")

        def pick(batches):
            for pdf in batches:
                size, take, slot = (pdf[c].to_numpy() for c in ("source_size", "take", "slot"))
                blocks, full = -(-size // block), size // block
                turn, place = slot // blocks, slot % blocks
                own = place < full  # a remainder shorter than a block ends each pass
                at = full.copy()
                at[own] = permute(place[own], full[own], mix(pdf["seed"].to_numpy()[own].view(U64) + turn[own].astype(U64)))
                words = np.minimum(np.where(own, block, size % block), take - turn * size - place * block)
                yield pd.DataFrame({"source_key": pdf["source_key"], "shard": pdf["shard"], "slot": slot, "block": at, "words": words})

        return slots.mapInPandas(pick, "source_key string, shard long, slot long, block long, words long")

    def taken(self) -> DataFrame:
        """Every document with the number of its words in the mix, repeats counted."""
        length = F.lit(self.block)
        row = ["doc_id", "source_key", "bucket", "copy", "size", "source_size", "target"]
        spans = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)))
        parts = self.placed.select(*row, "start", F.explode_outer(spans).alias("block"))
        begin = F.greatest(F.col("start") - F.col("block") * length, F.lit(0))
        end = F.least(F.col("start") + F.col("size") - F.col("block") * length, F.coalesce("words", F.lit(0)))
        joined = parts.join(self.slots.select("source_key", "block", "words").hint("merge"), ["source_key", "block"], "left")
        return joined.groupBy(*row).agg(F.coalesce(F.sum(F.greatest(end - begin, F.lit(0))), F.lit(0)).alias("taken")).drop("source_key", "bucket", "copy")

    def blocks(self) -> DataFrame:
        """The mixed corpus: ``shard, source, slot, n_words, doc_id`` (the list of documents) and ``text`` of every block taken."""
        length = self.block
        rows = self.placed.where("size > 0").select("source_key", "source", "doc_id", "start", "text")

        def cut(batches):
            for batch, data, edges in pieces(batches):
                words = find_words(data, edges)
                start = batch.column(3).to_numpy()
                row = words.row
                at = start[row] + np.arange(len(row)) - words.first[row]  # a word's place in its source
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] // length != at[:-1] // length)]))
                last = np.concatenate([first[1:], [len(row)]]) - 1
                ranges = np.zeros(len(data) + 1, np.int8)
                np.add.at(ranges, words.starts[first], 1)
                np.add.at(ranges, words.ends[last], -1)
                keep = np.cumsum(ranges[:-1], dtype=np.int8).astype(bool)
                ends = np.cumsum(words.ends[last] - words.starts[first]).astype(np.int32)
                text = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.concatenate([np.zeros(1, np.int32), ends])), pa.py_buffer(np.ascontiguousarray(data[keep])))
                of = pa.array(row[first])
                yield pa.record_batch([*(batch.column(i).take(of) for i in range(3)), pa.array(at[first] // length), pa.array(at[first] % length), text], ["source_key", "source", "doc_id", "block", "offset", "text"])

        schema = T.StructType([*(rows.schema[c] for c in ("source_key", "source", "doc_id")), T.StructField("block", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("text", T.StringType())])
        parts = rows.mapInArrow(cut, schema)
        # at most `length` words in a block
        packed = parts.groupBy("source_key", "block").agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text"))).alias("parts"))
        joined = self.slots.hint("merge").join(packed, ["source_key", "block"]).withColumn("parts", F.expr("filter(parts, p -> p.offset < words)"))
        text = F.array_join("parts.text", " ")
        whole = F.when(F.col("words") == length, text).otherwise(F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.lit(1), F.col("words").cast("int")), " "))
        return joined.select("shard", "source", "slot", F.col("words").alias("n_words"), F.col("parts.doc_id").alias("doc_id"), whole.alias("text"))

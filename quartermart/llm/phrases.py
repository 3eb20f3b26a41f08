"""Phrase collocations: word sequences that occur more often than their parts suggest.

Phrases are counted length by length, since every part of a frequent phrase is frequent. A phrase of n
words is packed into one number from the ids of its first and its last n-1 words. An
invertible permutation spreads these numbers evenly; their upper bits (the quotient) say where in a
filter an entry stands, and the rest is kept whole beside its count, so filters are compact and lose
nothing. Blocks of texts send sorted filters to shards, each of a range of quotients. A shard merges
them, and answers every block with the ids of its frequent phrases, from which the next length is counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from quartermart.llm.store import stored
from quartermart.llm.text import FOLDED, pieces

STOP, BLANK = np.zeros(256, bool), np.zeros(256, bool)
STOP[[*b".,;:!?\n\x0b\x0c\r"]] = BLANK[[*b" \t"]] = True
#: Stands for a place where no frequent phrase starts, or where a piece ends.
NONE = np.uint32(0xFFFFFFFF)
#: Words in a block of texts, and phrase occurrences counted in a shard, on average.
BLOCK, SHARD = 1 << 21, 1 << 22
U64 = np.uint64
ODD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class Permutation:
    """One-to-one and evenly spreading, over the numbers of a given width in bits."""

    def __init__(self, bits: int):
        self.mask, self.half = U64((1 << bits) - 1), U64((bits + 1) // 2)
        self.there = [U64(x % (1 << bits)) for x in ODD]
        self.back = [U64(pow(x, -1, 1 << bits)) for x in reversed(ODD)]

    def spread(self, x: np.ndarray) -> np.ndarray:
        for factor in self.there:
            x = (x * factor) & self.mask
            x = x ^ (x >> self.half)
        return x

    def restore(self, x: np.ndarray) -> np.ndarray:
        for factor in self.back:
            x = x ^ (x >> self.half)
            x = (x * factor) & self.mask
        return x


def pack_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """A counting quotient filter of ascending keys: entries per quotient, remainders, counts and large counts."""
    width = min(8, -(-max(0, bits - int(len(keys)).bit_length() + 1) // 8))
    low = min(8 * width, bits)
    slots = np.bincount((keys >> U64(low)).astype(np.int64) if low < 64 else np.zeros(len(keys), np.int64), minlength=1 << (bits - low))
    rest = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return slots.astype("<u4").tobytes(), rest.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()


def unpack_filter(slots: bytes, rest: bytes, counts: bytes, more: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that ``pack_filter`` was given."""
    slots, few = np.frombuffer(slots, "<u4"), np.frombuffer(counts, np.uint8)
    low = bits - int(len(slots)).bit_length() + 1
    width = len(rest) // max(1, len(few))
    whole = np.zeros((len(few), 8), np.uint8)
    whole[:, :width] = np.frombuffer(rest, np.uint8).reshape(len(few), width)
    keys = whole.view("<u8")[:, 0] & U64((1 << low) - 1)
    if low < 64:
        keys |= np.repeat(np.arange(len(slots), dtype=U64), slots) << U64(low)
    n = few.astype(np.int64)
    n[few == 255] = np.frombuffer(more, "<i8")
    return keys, n


def word_blocks(texts: DataFrame, text: str, lang: str, size: int) -> DataFrame:
    """Texts of one language as a block: its distinct words, their counts, and each word's place among them."""

    def code(batches):
        held: dict[str, list] = {}
        n = made = 0
        task = TaskContext.get().partitionId() << 32

        def send():
            nonlocal made
            for name, parts in held.items():
                words = pa.chunked_array([w for w, _ in parts]).combine_chunks().dictionary_encode()
                codes, breaks = words.indices.to_numpy().astype(np.uint32), np.concatenate([b for _, b in parts])
                count = np.bincount(codes, minlength=len(words.dictionary))
                ids = np.insert(codes, np.flatnonzero(breaks), NONE)
                yield pa.record_batch(
                    [pa.array([task + made]), pa.array([name]), pa.array([len(codes)]), pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), pa.array([count]), pa.array([ids.tobytes()])],
                    ["block", "lang", "n", "words", "counts", "ids"],
                )
                made += 1
            held.clear()

        for batch, data, rows in pieces(batches):
            inside = ~(STOP | BLANK)[data]
            edge = np.zeros(len(data) + 1, bool)
            edge[rows] = edge[0] = edge[-1] = True
            before, after = edge[:-1].copy(), edge[1:].copy()
            before[1:] |= ~inside[:-1]
            after[:-1] |= ~inside[1:]
            starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
            if not len(starts):
                continue
            offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(FOLDED[data[inside]]))
            stops, row = np.concatenate([[0], np.cumsum(STOP[data])]), np.searchsorted(rows, starts, "right") - 1
            breaks = np.ones(len(starts), bool)
            breaks[1:] = (stops[starts[1:]] != stops[ends[:-1]]) | (row[1:] != row[:-1])
            names = batch.column(1).dictionary_encode()
            of = names.indices.to_numpy()[row]
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = np.flatnonzero(of == k)
                if len(own):
                    held.setdefault(name, []).append((words.take(pa.array(own)), breaks[own]))
            n += len(starts)
            if n >= size:
                yield from send()
                n = 0
        yield from send()

    labelled = texts.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang")).where("text is not null")
    return labelled.mapInArrow(code, "block long, lang string, n long, words array<string>, counts array<long>, ids binary")


def neighbours(ids: np.ndarray) -> np.ndarray:
    """Places at which a phrase starts and another one at the next word."""
    return np.flatnonzero((ids[:-1] != NONE) & (ids[1:] != NONE))


def packed(ids: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
    """Permuted numbers of the phrases that start at places ``at`` and are one word longer than those in ``ids``."""
    return Permutation(2 * bits).spread((ids[at].astype(U64) << U64(bits)) | ids[at + 1].astype(U64))


def id_bits(phrases: DataFrame) -> int:
    top = phrases.agg(F.max("id")).first()[0] or 0
    if top >= int(NONE):
        raise OverflowError("more than 2^32 frequent phrases of one length: raise min_count")
    return max(1, int(top).bit_length())


def count_longer(blocks: DataFrame, bits: int, min_count: int, per_shard: int) -> tuple[DataFrame, DataFrame]:
    """Phrases one word longer than those of ``blocks``: the frequent ones, and what each block needs to know of them."""
    occurrences = blocks.agg(F.sum("pairs")).first()[0] or 0
    top = min(2 * bits, max(0, (occurrences // per_shard).bit_length()))  # 2^top shards
    low = 2 * bits - top

    def count(batches):
        for batch in batches:
            for block, ids in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), np.uint32)
                keys, n = np.unique(packed(ids, neighbours(ids), bits), return_counts=True)
                shard = (keys >> U64(low)).astype(np.int64) if low < 64 else np.zeros(len(keys), np.int64)
                edges = np.concatenate([np.flatnonzero(np.diff(shard, prepend=-1)), [len(keys)]])
                parts = [(int(shard[a]), *pack_filter(keys[a:b] & U64((1 << low) - 1), n[a:b], low)) for a, b in zip(edges[:-1], edges[1:])]
                if parts:
                    yield pa.record_batch([pa.array([block.as_py()] * len(parts)), *map(pa.array, zip(*parts))], ["block", "shard", "slots", "rest", "counts", "more"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["shard"].iloc[0])
        filters = [unpack_filter(*row, low) for row in pdf[["slots", "rest", "counts", "more"]].itertuples(index=False)]
        every = np.concatenate([k for k, _ in filters])
        order = np.argsort(every, kind="stable")  # merges the sorted runs
        new = np.flatnonzero(np.diff(every[order], prepend=every[order[0]] ^ U64(1)))
        keys, sums = every[order[new]], np.add.reduceat(np.concatenate([n for _, n in filters])[order], new)
        often = sums >= min_count
        ids = np.full(len(keys), NONE, np.uint32)
        ids[often] = np.arange(np.count_nonzero(often), dtype=np.int64) * (1 << top) + shard
        answers = [ids[np.searchsorted(keys, k)].tobytes() for k, _ in filters]
        pair = Permutation(2 * bits).restore(keys[often] | (U64(shard) << U64(low) if low < 64 else U64(0)))
        rows = pd.DataFrame({"block": pdf["block"], "shard": shard, "ids": answers, "pairs": None, "sums": None})
        rows.loc[len(rows)] = [-1, shard, ids[often].tobytes(), pair.tobytes(), sums[often].tobytes()]
        return rows

    def listed(batches):
        for batch in batches:
            for ids, pairs, sums in zip(*(batch.column(i) for i in range(3))):
                pair = np.frombuffer(pairs.as_buffer(), U64)
                columns = np.frombuffer(ids.as_buffer(), np.uint32), pair >> U64(bits), pair & U64((1 << bits) - 1), np.frombuffer(sums.as_buffer(), np.int64)
                yield pa.record_batch([pa.array(x.astype(np.int64)) for x in columns], ["id", "first", "last", "n"])

    filters = blocks.select("block", "ids").mapInArrow(count, "block long, shard long, slots binary, rest binary, counts binary, more binary")
    merged = stored(filters.groupBy("shard").applyInPandas(merge, "block long, shard long, ids binary, pairs binary, sums binary"), "phrase-shards")
    found = merged.where("block = -1").select("ids", "pairs", "sums").mapInArrow(listed, "id long, first long, last long, n long")
    return found, merged.where("block >= 0").select("block", "shard", "ids")


def next_blocks(blocks: DataFrame, answers: DataFrame, bits: int) -> DataFrame:
    """The blocks with the ids of phrases that are one word longer."""

    def advance(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(own["ids"].iloc[0], np.uint32)
        at, longer = neighbours(ids), np.full(len(ids), NONE, np.uint32)
        if len(at):
            known = np.frombuffer(b"".join(told.sort_values("shard")["ids"]), np.uint32)
            longer[at] = known[np.unique(packed(ids, at, bits), return_inverse=True)[1]]
        return pd.DataFrame({"block": own["block"], "ids": [longer.tobytes()], "pairs": len(neighbours(longer))})

    return blocks.select("block", "ids").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(advance, "block long, ids binary, pairs long")


def find_collocations(
    texts: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, min_count: int = 30, covered: tuple[int, int] = (4, 5), block: int = BLOCK, per_shard: int = SHARD
) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``min_count`` times, per language.

    Words are compared without A-Z case; phrases don't cross ``. , ; : ! ?`` or line breaks. Returns
    ``lang, phrase`` (words joined by blanks), ``a`` (occurrences, overlapping ones included), ``l``
    and ``r`` (those of the two parts at the weakest cut), ``n`` (words of the language) and ``score``
    (2,000,000 a / (l + r), rounded down, at that cut). A phrase is left out if one that contains it
    occurs at least ``covered`` (a fraction) times as often. Null texts have no words; a null language
    counts as ``und``; repeated rows count each time.
    """
    blocks = stored(word_blocks(texts, text, lang, block), "phrase-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select("block", "lang", "pos", F.col("col.words").alias("word"), F.col("col.counts").alias("n"))
    often = entries.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    number = F.monotonically_increasing_id()
    often = stored(often.select("lang", "word", "n", F.spark_partition_id().alias("part"), number.bitwiseAND((1 << 33) - 1).alias("row")), "phrase-words")
    parts = (often.agg(F.max("part")).first()[0] or 0) + 1
    often = often.withColumn("id", F.col("row") * parts + F.col("part"))

    def translate(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame({"block": [], "ids": [], "pairs": []})
        codes = np.frombuffer(own["ids"].iloc[0], np.uint32)
        table = np.full(int(own["distinct"].iloc[0]) + 1, NONE, np.uint32)
        table[known["pos"].to_numpy()] = known["id"].to_numpy()
        ids = table[np.minimum(codes, len(table) - 1)]
        return pd.DataFrame({"block": own["block"], "ids": [ids.tobytes()], "pairs": len(neighbours(ids))})

    known = entries.join(often.select("lang", "word", "id"), ["lang", "word"]).select(F.col("block").alias("of_block"), "pos", "id")
    coded = blocks.select("block", "ids", F.size("words").alias("distinct")).groupBy("block").cogroup(known.groupBy("of_block"))
    current = stored(coded.applyInPandas(translate, "block long, ids binary, pairs long"), "phrase-ids")

    # starts and ends: how often the first, and the last, 1, 2, ... words of a phrase occur
    shorter = often.select("id", "lang", F.array("word").alias("words"), F.array("n").alias("starts"), F.array("n").alias("ends"))
    lengths = []
    for length in range(2, longest + 1):
        bits = id_bits(shorter)
        found, answers = count_longer(current, bits, min_count, per_shard)
        left = shorter.select(F.col("id").alias("first"), "lang", "words", "starts")
        right = shorter.select(F.col("id").alias("last"), F.element_at("words", -1).alias("word"), "ends")
        phrases = found.join(left, "first").join(right, "last").select(
            "id", "lang", F.concat("words", F.array("word")).alias("words"), F.concat("starts", F.array("n")).alias("starts"), F.concat("ends", F.array("n")).alias("ends"), "first", "last", "n"
        )
        lengths.append(stored(phrases, "phrases"))
        shorter = lengths[-1]
        if length < longest:
            current = stored(next_blocks(current, answers, bits), "phrase-ids")

    cut = lambda k: F.struct(
        F.expr("cast(2000000 * cast(n as decimal(20, 0)) div (get(starts, cut - 1) + get(ends, size(words) - cut - 1)) as bigint)".replace("cut", str(k))).alias("score"),
        F.lit(k).alias("cut"), F.get("starts", F.lit(k - 1)).alias("l"), F.get("ends", F.size("words") - k - 1).alias("r"),
    )
    results = []
    for i, phrases in enumerate(lengths):
        weakest = phrases.withColumn("cut", F.array_min(F.array(*(cut(k) for k in range(1, i + 2)))))
        if i + 1 < len(lengths):  # whatever contains a phrase contains one that is a word longer and at least as frequent
            inside = lengths[i + 1].select(F.explode(F.array("first", "last")).alias("id"), F.col("n").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
            weakest = weakest.join(inside, "id", "left").where(F.coalesce(F.col("longer") * covered[1] < F.col("n") * covered[0], F.lit(True)))
        results.append(weakest.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every.join(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Each language's ``limit`` highest-scoring phrases, with their ``rank``; ties go to more frequent, then smaller ones."""
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)  # tasks send no more than that many each
    return best.withColumn("rank", F.col("rank").cast("long"))

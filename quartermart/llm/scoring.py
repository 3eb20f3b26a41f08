"""Language-model scoring with word triples, pairs and single words.

Every word, pair and triple of the training texts counts. Each probability is smoothed by absolute
discounting, with the mass left over going to the next shorter n-gram. The counts grow with the
corpus and no task holds them all: texts are coded in blocks, each block sends its distinct triples
to shards by their first words, and a shard adds up the blocks' counts and answers with those of the
triple, its first pair and its first word. A text's triples overlap, so these answers give every
token all counts that it needs. Only frequent words are sent to tasks, to code them as small numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.store import stored
from quartermart.llm.text import FOLDED, U64, find_words, free_name, hash_ranges, mix, pieces
from quartermart.llm.trie import EliasFano, Mapped

#: Stands for the end of a text, which counts as a token.
END = U64(0x5DEECE66D1234567)
#: Words coded by rank instead of hash, and those so frequent that their triples spread over all shards.
HEAD, SPREAD = 1 << 18, 1 << 12
#: Codes for the places before a text's first token and after its last.
START, NONE = 1 << 62, (1 << 62) + 1
#: Tokens in a block of texts, and triples sent to a shard, on average.
BLOCK, SHARD = 1 << 20, 1 << 20
DISCOUNT = 0.75


def tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token (words without A-Z case, then an end per text), and each text's first token."""
    words = find_words(data, rows)
    hashes = np.insert(hash_ranges(data, words.starts, words.ends, FOLDED), words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def count_words(texts: DataFrame) -> DataFrame:
    """``hash, n`` of every token of ``text``."""

    def count(batches):
        held, size = [], 0

        def merged():
            found, back = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
            return found, np.bincount(back, np.concatenate([n for _, n in held])).astype(np.int64)

        def send():
            found, n = merged()
            for a in range(0, len(found), 1 << 16):
                yield pa.record_batch([pa.array(found[a : a + (1 << 16)].view(np.int64)), pa.array(n[a : a + (1 << 16)])], ["hash", "n"])

        for _, data, rows in pieces(batches):
            held.append(np.unique(tokens(data, rows)[0], return_counts=True))
            size += len(held[-1][0])
            if size > 1 << 22:
                held = [merged()]
                size = len(held[0][0])
                if size > 1 << 21:
                    yield from send()
                    held, size = [], 0
        if held:
            yield from send()

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


class Head:
    """Numbers of frequent words by their hash."""

    def __init__(self, hashes: np.ndarray, n: np.ndarray):
        rank = np.lexsort((hashes, -n))
        hashes, n = hashes[rank], n[rank]
        order = np.argsort(hashes)
        level = EliasFano.build(hashes[order])
        self.low = level.low
        self.counts = n
        self.arrays = {f"word_{k}": v for k, v in level.arrays.items()} | {"rank": order.astype(np.int32)}


def numbers(index: Mapped, low: int, hashes: np.ndarray) -> np.ndarray:
    """The rank of each word among the frequent ones, -1 for others."""
    at = EliasFano({k: index[f"word_{k}"] for k in ("marks", "zeros", "packed", "size")}, low).find(hashes)
    return np.where(at >= 0, index["rank"][at], -1).astype(np.int64) if len(index["rank"]) else at


def packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of 64-bit integers, compressed byte place by byte place."""
    planes = np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(block: bytes, columns: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(block, columns * n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, n).transpose(0, 2, 1)).view(np.int64).reshape(columns, n)


def spread(codes: np.ndarray) -> np.ndarray:
    return (codes >= 0) & (codes < SPREAD) | (codes == START)


def triples(codes: np.ndarray, first: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct triples around a block's tokens, by shard.

    Returns their three codes, each shard's first triple, the order that sorts them by shard, and
    each token's triple before that order.
    """
    names, ids = np.unique(np.concatenate([codes, [START, NONE]]), return_inverse=True)
    k, start, none, v = len(names), ids[-2], ids[-1], ids[:-2]
    u, w = np.concatenate([[start], v[:-1]]), np.concatenate([v[1:], [none]])
    u[first[:-1]], w[first[1:] - 1] = start, none
    pair = u * k + v
    if k**3 >= 1 << 63:
        pair = np.unique(pair, return_inverse=True)[1]
    _, at, of = np.unique(pair * k + w, return_index=True, return_inverse=True)
    grams = names[np.stack([u[at], v[at], w[at]])]
    key = mix(grams[0].view(U64)) + np.where(spread(grams[0]), mix(grams[1].view(U64) ^ END), U64(0))
    shard = (mix(key) % U64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    return grams[:, order], np.searchsorted(shard[order], np.arange(shards + 1)), order, of


def answers(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each triple the counts of it, its first pair and first word, and the kinds that follow those two.

    The second result has, for each word that is spread over shards, the kinds of pairs it begins here.
    """
    u, v, w = grams.view(U64)
    pair = mix(mix(u) + v)
    _, at3, of3 = np.unique(mix(pair + w), return_index=True, return_inverse=True)
    n3 = np.bincount(of3, n, len(at3))
    _, at2, of2 = np.unique(pair[at3], return_index=True, return_inverse=True)
    n2, kinds2 = np.bincount(of2, n3, len(at2)), np.bincount(of2, n3 > 0, len(at2))
    firsts, of1 = np.unique(grams[0][at3[at2]], return_inverse=True)
    n1, kinds1 = np.bincount(of1, n2, len(firsts)), np.bincount(of1, n2 > 0, len(firsts))
    common = np.zeros(SPREAD, np.int64)
    own = (firsts >= 0) & (firsts < SPREAD)
    common[firsts[own]] = kinds1[own]
    pair_of, word_of = of2[of3], of1[of2[of3]]
    return np.stack([n3[of3], n2[pair_of], kinds2[pair_of], n1[word_of], kinds1[word_of]]).astype(np.int64), common


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row's text with a model of the rows where ``training`` is true.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (after the two tokens before each);
    ``text`` is not returned. Null and empty texts consist of one end token. Without training rows
    every word is unknown. Repeated rows are scored alike and all returned.
    """
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    known = docs.where(training).select(F.coalesce(text, F.lit("")).alias("text"))
    words = stored(count_words(known), "word-counts")
    ends = F.sum(F.when(F.col("hash") == int(END), F.col("n")))
    size, total, ended = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(ends, F.lit(0))).first()
    # one row for each of at most 1024 steps of the count's logarithm
    steps = words.groupBy(F.floor(16 * F.log2("n")).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect()
    least, filled = None, 0
    for step in steps:
        filled += step["words"]
        if filled > HEAD and least is not None:
            break
        least = step["n"]
    top = words.where(F.col("n") >= (least or 0)).toArrow()
    head = Head(top.column("hash").to_numpy().view(U64), top.column("n").to_numpy())
    shared, low = docs.sparkSession.sparkContext.broadcast(Mapped(head.arrays)), head.low

    keep = [c for c in docs.columns if c not in (text, *made)]
    trains, body = free_name(keep, "trains"), free_name(keep, "text")
    ready = docs.select(*keep, F.coalesce(training, F.lit(False)).alias(trains), F.coalesce(text, F.lit("")).alias(body))

    def code(batches):
        held, size, made = [], 0, 0

        def block():
            rows = pa.Table.from_batches([b for b, _, _ in held]).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_table(rows)
            number = TaskContext.get().partitionId() << 32 | made
            lengths = np.concatenate([n for _, _, n in held])
            return pa.record_batch([pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([packed(lengths)], pa.binary()), pa.array([packed(np.concatenate([c for _, c, _ in held]))], pa.binary())], ["block", "tokens", "rows", "lengths", "codes"])

        for batch, data, rows in pieces(batches, body):
            hashes, first = tokens(data, rows)
            rank = numbers(shared.value, low, hashes)
            codes = np.where(rank >= 0, rank, (hashes | U64(1 << 63)).view(np.int64))
            own = pa.record_batch([c.take(pa.array(np.arange(batch.num_rows))) for c in batch.columns[:-1]], batch.schema.names[:-1])
            if held and size + len(codes) > BLOCK:
                yield block()
                held, size, made = [], 0, made + 1
            held.append((own, codes, np.diff(first)))
            size += len(codes)
        if held:
            yield block()

    coded = stored(ready.mapInArrow(code, "block long, tokens long, rows binary, lengths binary, codes binary"), "coded-texts")
    shards = max(1, -(-(coded.agg(F.sum("tokens")).first()[0] or 0) // SHARD))

    def opened(rows: bytes, lengths: bytes, codes: bytes, n: int):
        """A block's rows, its tokens' codes and each text's first token."""
        table = pa.ipc.open_stream(rows).read_all()
        first = np.concatenate([[0], np.cumsum(unpacked(lengths, 1, table.num_rows)[0])])
        return table, unpacked(codes, 1, n)[0], first

    def ask(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                number, n, *parts = (c[row].as_py() for c in batch.columns)
                table, codes, first = opened(*parts, n)
                grams, cuts, order, of = triples(codes, first, shards)
                learned = np.repeat(table.column(trains).to_numpy(), np.diff(first))
                counts = np.bincount(of, learned, len(order))[order]
                own = np.flatnonzero(np.diff(cuts))
                sent = [packed(*grams[:, a:b], counts[a:b]) for a, b in zip(cuts[own], cuts[own + 1])]
                yield pa.record_batch([pa.array(own), pa.array(np.full(len(own), number)), pa.array(np.diff(cuts)[own]), pa.array(sent, pa.binary())], ["shard", "block", "n", "grams"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked.column("n").to_numpy()
        got = np.concatenate([unpacked(x.as_py(), 4, n) for x, n in zip(asked.column("grams"), sizes)], axis=1)
        found, common = answers(got[:3], got[3])
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        sent = [packed(*found[:, a:b]) for a, b in zip(cuts, cuts[1:])]
        kinds = [common.tolist()] + [None] * (len(sizes) - 1)
        return pa.table([asked.column("shard"), asked.column("block"), pa.array(sent, pa.binary()), pa.array(kinds, pa.list_(pa.int64()))], ["shard", "block", "found", "common"])

    asked = coded.mapInArrow(ask, "shard long, block long, n long, grams binary")
    answered = stored(asked.groupBy("shard").applyInArrow(answer, "shard long, block long, found binary, common array<long>"), "ngram-counts")
    # one row for each spread word
    common = answered.select(F.posexplode("common").alias("word", "kinds")).groupBy("word").agg(F.sum("kinds").alias("kinds")).toArrow()
    kinds_of = np.zeros(SPREAD)
    kinds_of[common.column("word").to_numpy()] = common.column("kinds").to_numpy()
    counts_of = np.zeros(SPREAD)
    counts_of[: len(head.counts)] = head.counts[:SPREAD]
    floor = total + 0.5 * (size + 1)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        _, n, *parts = (c[0].as_py() for c in block.columns)
        table, codes, first = opened(*parts, n)
        _, cuts, order, of = triples(codes, first, shards)
        got = np.zeros((5, len(order)))
        for shard, x in zip(found.column("shard").to_pylist(), found.column("found")):
            a, b = cuts[shard], cuts[shard + 1]
            got[:, order[a:b]] = unpacked(x.as_py(), 5, b - a)
        n3, n2, kinds2, n1, kinds1 = got[:, of]  # of the triple around each token, and of the token before it
        last = first[1:] - 1
        later = np.ones(n, bool)
        later[first[:-1]] = False
        later = np.flatnonzero(later)

        before = later - 1
        count, kinds = np.zeros(n), np.zeros(n)
        count[before], kinds[before] = n1[later], kinds1[later]
        often = np.flatnonzero((codes >= 0) & (codes < SPREAD))
        count[often], kinds[often] = counts_of[codes[often]], kinds_of[codes[often]]
        count[last] = ended
        single = (count + 0.5) / floor
        full = single.copy()
        for seen, context, follow in ((n2[later], count[before], kinds[before]), (n3[before], n2[before], kinds2[before])):
            share = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * follow * full[later]) / np.maximum(context, 1)
            full[later] = np.where(context > 0, share, full[later])
        total_of = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
        results = [pa.array(np.diff(first)), total_of((count > 0).astype(np.int64)), pa.array(np.full(table.num_rows, total)), total_of(np.log10(single)), total_of(np.log10(full))]
        return pa.table([*(table.column(c) for c in keep), *results], [*keep, *made])

    kinds = [T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()]
    schema = T.StructType([*(ready.schema[c] for c in keep), *(T.StructField(c, kind) for c, kind in zip(made, kinds))])
    return coded.groupBy("block").cogroup(answered.select("block", "shard", "found").groupBy("block")).applyInArrow(score, schema)

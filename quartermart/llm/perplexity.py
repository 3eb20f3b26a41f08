"""Quality rules: simple text rules plus n-gram perplexity bands per language.

Spark counts character n-grams of all documents per language. A modified Kneser-Ney model over them,
kept as sorted gram codes beside their costs, gives every document's perplexity. Each language's own
quartiles set a lower band (text too predictable: boilerplate, repetition) and an upper one (text
that reads like no other in its language), and documents outside are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.charmodel import Costs, Scorer, count_grams, fetch_counts, label_groups
from quartermart.llm.store import stored
from quartermart.llm.text import SEPARATOR, U64, find_words, free_name, hash_ranges, mix, pieces, window_hashes, within

SYMBOLS = "#*$%&|<>"
#: Model for documents whose language is unknown.
POOLED = ""


def kneser_ney_costs(grams: np.ndarray, n: np.ndarray) -> Costs:
    """Interpolated modified Kneser-Ney costs: three discounts per order, continuation counts below the top."""
    orders = [(grams, n)]
    for depth in (3, 2, 1):
        own, kinds = np.unique(orders[0][0] % 64**depth, return_counts=True)
        orders.insert(0, (own, kinds.astype(float)))
    lower = np.full(1, 1 / 64)
    for depth, (own, count) in enumerate(orders):
        size = 64**depth
        n1, n2, n3, n4 = (max(1, np.count_nonzero(count == k)) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])
        cut = off[np.minimum(count, 3).astype(int) - 1]
        total = np.bincount(own >> 6, count, size)
        leave = np.where(total > 0, np.bincount(own >> 6, cut, size) / np.maximum(total, 1), 1.0)
        below = lower[own % size] if depth else np.full(len(own), 1 / 64)
        p = (count - cut) / total[own >> 6] + leave[own >> 6] * below
        if depth == 3:
            return Costs(-np.log2(lower), -np.log2(leave), own, -np.log2(p))
        full = np.repeat(leave, 64) * (np.tile(lower, 64) if depth else 1 / 64)
        full[own] = p
        lower = full
    raise AssertionError


def line_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every ``\\n``-split line, and its document; each document has at least one."""
    breaks = np.flatnonzero(data == 10)
    of_break = np.searchsorted(rows, breaks, "right") - 1
    starts, ends = np.concatenate([rows[:-1], breaks + 1]), np.concatenate([breaks, rows[1:]])
    row = np.arange(len(rows) - 1)
    order, back = np.lexsort((starts, np.concatenate([row, of_break]))), np.lexsort((ends, np.concatenate([of_break, row])))
    return starts[order], ends[back], np.concatenate([row, of_break])[order]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether another one equals it, and whether an earlier one does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] |= same
    several[order[:-1]] |= same
    return several, later


def text_measures(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated 3-word windows."""
    words = find_words(data, rows)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[rows])
    letters = ~SEPARATOR[data] & ((data & 0xC0) != 0x80)
    symbols = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))

    starts, ends, line_row = line_hashes(data, rows)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = last > first
    keys = mix(hash_ranges(data, starts[filled], ends[filled]) + line_row[filled].astype(U64) * U64(0xD1342543DE82EF95))
    dup_lines = np.bincount(line_row[filled][repeats(keys)[1]], minlength=len(rows) - 1)

    row = words.row
    hashes = window_hashes(hash_ranges(data, words.starts, words.ends), 3)
    at = np.flatnonzero(within(row, 3))
    again = at[repeats(mix(hashes[at] + row[at].astype(U64) * U64(0xD1342543DE82EF95)))[0]]
    covered = np.zeros(len(row), bool)
    for k in range(3):
        covered[again + k] = True
    return [np.diff(words.first), total(letters), total(symbols), dup_lines, np.bincount(row[covered], minlength=len(rows) - 1)]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(
    texts: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 50, max_repeat_percent: int = 50, below: float = 2.0, above: float = 3.0, learn_symbols: int = 50
) -> DataFrame:
    """Add text measures, ``base_failed``, ``bits_per_byte`` (log perplexity) and ``kept`` to every row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    the words stand in 3-word windows that the text repeats. The other documents of a language set
    its band (``band_low`` to ``band_high``): from ``below`` interquartile ranges under the lower
    quartile of their perplexity, where boilerplate lies, to ``above`` ranges over the upper one, where
    mixed languages and noise begin. Models learn only from texts with at most one of SYMBOLS in
    ``learn_symbols`` characters, so texts full of symbols stay as improbable as they look. Every
    language has its own model; a null language, or one without such texts, uses a model of all of
    them. Null and empty texts have no words and fail. Repeated rows are judged alike. ``text`` itself
    is not returned; columns of these names already present are replaced.
    """
    made = [*MEASURES, "base_failed", "bits_per_byte", "kept", "band_low", "band_high"]
    texts = texts.drop(*made)
    own = free_name(texts.columns, "model_language")
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    plain = texts.withColumn(own, F.coalesce(lang, F.lit(POOLED))).where(symbols * learn_symbols <= F.length(text))
    counts = stored(count_grams(plain, own, text), "perplexity-grams")
    groups = label_groups(counts.where(F.col("label") != POOLED))
    names = [name for group in groups for name in group]
    marked = texts.withColumn(own, F.when(F.col(lang).isin(names), F.col(lang)).otherwise(POOLED) if names else F.lit(POOLED))
    keep = [c for c in marked.columns if c != text]
    schema = T.StructType([*(marked.schema[c] for c in keep), *(T.StructField(c, T.LongType()) for c in MEASURES), T.StructField("bits_per_byte", T.DoubleType())])

    def scored_by(group: list[str], counts: DataFrame) -> DataFrame:
        """The texts of one group of languages; its models are sent to the tasks."""
        found = fetch_counts(counts) or {POOLED: (np.zeros(0, np.int64), np.zeros(0))}
        shared = texts.sparkSession.sparkContext.broadcast(Scorer({name: kneser_ney_costs(*grams) for name, grams in found.items()}))

        def measure(batches):
            scorer = shared.value
            column = {name: i for i, name in enumerate(scorer.labels)}
            for batch, data, rows in pieces(batches, text):
                label = np.array([column[x] for x in batch.column(batch.schema.get_field_index(own)).to_pylist()])
                bits = scorer.own_bits(data, rows, label) / np.maximum(np.diff(rows), 1)
                columns = [batch.column(batch.schema.get_field_index(c)) for c in keep]
                yield pa.record_batch([*columns, *(pa.array(np.asarray(m, np.int64)) for m in text_measures(data, rows)), pa.array(bits)], [*keep, *MEASURES, "bits_per_byte"])

        return marked.where(F.col(own).isin(group)).mapInArrow(measure, schema)

    scored = scored_by([POOLED], counts.groupBy("gram").agg(F.sum("n").alias("n")).select(F.lit(POOLED).alias("label"), "gram", "n"))
    for group in groups:
        scored = scored.unionByName(scored_by(group, counts.where(F.col("label").isin(group))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scored = stored(scored.withColumn("base_failed", failed), "perplexity")
    quartiles = F.percentile_approx("bits_per_byte", [0.25, 0.75], 10000)
    spread = F.col("q")[1] - F.col("q")[0]
    bands = scored.where(~F.col("base_failed")).groupBy(own).agg(quartiles.alias("q")).select(own, (F.col("q")[0] - below * spread).alias("band_low"), (F.col("q")[1] + above * spread).alias("band_high"))
    inside = F.col("bits_per_byte").between(F.col("band_low"), F.col("band_high"))
    # one row for each of the languages in ``names``, and one for the others
    judged = scored.join(F.broadcast(bands), own, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
    return judged.select(*[c for c in texts.columns if c != text], *made)

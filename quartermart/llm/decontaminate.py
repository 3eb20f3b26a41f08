"""Benchmark decontamination as a prefix-filtered set join, in DataFrame operations throughout.

Every run of 13 words of a benchmark item (a shorter item whole) is a window to look for. A document
can only contain a window if it contains the window's rarest word, so that word alone is the prefix
to join on. Words are ranked by their count in the documents. Documents test their words against a
bit table of prefix words; the few that pass carry their neighbouring words along, join
the windows, and count only where the whole window stands at the right place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermart.llm.store import stored
from quartermart.llm.text import free_name

#: ASCII letters and digits and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of the bit table for each word in it, at least; about one other word in as many passes.
BITS = 16


def words_of(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.col(text), F.lit(WORD), 0), F.array().cast("array<string>"))


@dataclass
class WordFilter:
    """Bit masks that contain every word of a set, and few others; any case of a word is in, too."""

    entries: int
    masks: Column

    @staticmethod
    def place(word: Column, entries: int) -> tuple[Column, Column]:
        h = F.xxhash64(F.lower(word))
        return F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(entries - 1)).cast("int"), h.bitwiseAND(F.lit(63)).cast("int")

    @classmethod
    def of(cls, words: DataFrame, column: str) -> WordFilter:
        """The filter grows with the benchmark, by about two bytes a distinct word, and is part of the plan."""
        words = words.select(column).distinct()
        entries = 1 << max(12, (words.count() * BITS // 64).bit_length())
        slot, bit = cls.place(F.col(column), entries)
        mask = F.bit_or(F.expr("shiftleft(1L, bit)"))
        rows = words.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(mask.alias("mask")).collect()
        found = {r["slot"]: r["mask"] for r in rows}
        return cls(entries, F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(entries))), ",").cast("array<bigint>"))

    def passes(self, word: Column) -> Column:
        slot, bit = self.place(word, self.entries)
        return F.getbit(F.get(self.masks, slot), bit) == 1


def fold(word: Column) -> Column:
    return F.translate(word, UPPER, LOWER)


def item_windows(items: DataFrame, docs: DataFrame, item: str, item_text: str, text: str, size: int) -> DataFrame:
    """Distinct windows of all items: the ``window``'s words, its ``token`` (rarest word), the token's place ``skip``, and ``items``."""
    words = F.transform(words_of(item_text), fold)
    split = items.select(F.col(item).alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = split.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    windows = stored(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark-windows")

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    known = WordFilter.of(vocabulary, "word")
    met = docs.select(F.explode(F.filter(words_of(text), known.passes)).alias("word"))
    counts = met.groupBy("word").count().groupBy(fold(F.col("word")).alias("word")).agg(F.sum("count").alias("n"))
    ranked = vocabulary.join(counts, "word", "left")
    each = windows.select("window", F.posexplode("window").alias("skip", "word")).join(ranked, "word")
    first = each.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "skip")).alias("rarest"))
    return stored(windows.join(first, "window").select("window", "items", F.col("rarest.word").alias("token"), F.col("rarest.skip").alias("skip")), "benchmark-prefixes")


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", size: int = 13, percent: int = 5) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurrence of an item's window), ``items`` found, ``contaminated``.

    Words are compared without A-Z case. A document is contaminated when hit words make up at least
    ``percent`` percent of it. Null and empty texts have no words and are clean; items without words
    never occur; items with a null id are looked for but not listed. Rows that repeat both key and
    text give one row; an empty benchmark leaves every document clean.
    """
    windows = item_windows(items, docs, item, item_text, text, size)
    known = WordFilter.of(windows, "token")

    def candidates(words: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: (i < F.size(words)) & known.passes(F.get(words, i)))
        near = lambda i: F.transform(F.slice(words, F.greatest(i - size + 2, F.lit(1)), 2 * size), fold)
        found = F.transform(places, lambda i: F.struct(i.alias("at"), fold(F.get(words, i)).alias("token"), near(i).alias("near")))
        return F.struct(F.size(words).alias("n_words"), found.alias("found"))

    # the one-element array binds the split words, so that they are split once
    scanned = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.transform(F.array(words_of(text)), candidates)[0].alias("scan"))
    spread = scanned.select("key", "version", F.col("scan.n_words").cast("long").alias("n_words"), F.explode_outer("scan.found").alias("c")).select(
        "key", "version", "n_words", "c.at", "c.near", F.coalesce("c.token", F.concat(F.lit(" "), F.col("version").cast("string"))).alias("token")  # no window has a token with a blank
    )
    start = F.col("at") - F.col("skip")
    offset = start - F.greatest(F.col("at") - size + 1, F.lit(0)) + 1
    there = (start >= 0) & (F.when(start >= 0, F.slice("near", offset, F.size("window"))) == F.col("window"))
    hits = spread.join(windows, (spread["token"] == windows["token"]) & there, "left")
    place = F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), F.size("window").alias("n")))
    found = hits.groupBy("key", "version", "n_words").agg(F.collect_set(place).alias("places"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1))))
    n_hit = F.size(covered).cast("long")
    measured = found.select(F.col("key").alias(key), "n_words", n_hit.alias("n_hit"), "items")
    return measured.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones; rows with a null key stay."""
    name = free_name(docs.columns, "contaminated_key")
    found = find_contamination(docs, items, key, **options).where("contaminated").select(F.col(key).alias(name))
    return docs.join(found, F.col(key) == F.col(name), "left_anti")

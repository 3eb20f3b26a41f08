"""The operators applied to a folder of stored tables, each with production parameters.

The folder holds ``documents``, ``pages`` and ``benchmark`` as Parquet. Every function reads its
whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm.bpe import decode_tokens, encode_texts, read_vocabulary
from quartermart.llm.decontaminate import find_contamination
from quartermart.llm.jaccard import similarity_groups
from quartermart.llm.language import identify_language, train_languages
from quartermart.llm.linededup import drop_repeated_lines
from quartermart.llm.mixing import Mixture
from quartermart.llm.perplexity import judge_quality
from quartermart.llm.phrases import find_collocations, top_phrases
from quartermart.llm.pii import KINDS, find_personal_data, spell
from quartermart.llm.runs import collapse_runs
from quartermart.llm.scoring import score_texts
from quartermart.llm.substring import drop_repeated_passages
from quartermart.llm.urls import filter_urls

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(k: int) -> F.Column:
    """A document's fold 0 to k-1, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % k


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 1 of 3."""
    docs = documents(spark, root).withColumn("held_out", F.coalesce(fold(3) == 1, F.lit(False)))
    model = train_languages(docs.where(~F.col("held_out")))
    found = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page by its URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "margin")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    judged = judge_quality(documents(spark, root).select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits_per_byte", "band_low", "band_high")


def mixed_document_shares(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return Mixture(documents(spark, root), block=256).taken().select("doc_id", "size", "source_size", "target", "taken")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts, and a checksum of the text left after line deduplication."""
    cleaned = drop_repeated_lines(documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.concat_ws(",", F.sort_array(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts, and a checksum of the words left after substring deduplication."""
    cleaned = drop_repeated_passages(documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_groups(documents(spark, root)).withColumnRenamed("component", "component_id")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    found = find_personal_data(documents(spark, root))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long") for i, kind in enumerate(KINDS[:4])}
    return found.withColumns(counts).select("doc_id", *counts, F.sha2(spell("base"), 256).alias("base_sha256"), spell("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents outside fold 1 of 5."""
    docs = documents(spark, root).select("doc_id", "text").withColumn("held_out", F.coalesce(fold(5) == 1, F.lit(False)))
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with checksums of the token ids and of the text they decode to.

    ``vocabulary`` is the path of a rank file, by default the multilingual one in TOKENIZER_DIR.
    """
    ranks = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(documents(spark, root).select("doc_id", "text"), ranks).select("doc_id", "tokens")
    spelled = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(spelled, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the one with most copies, and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))

    def more_copies(a: F.Column, b: F.Column) -> F.Column:
        copies = b["length"] * a["period"] - a["length"] * b["period"]
        by = F.when(copies != 0, copies).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(by).cast("int")

    top = F.get(F.array_sort("runs", more_copies), F.lit(0))
    spelled = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(spelled, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases of two to four words that stand out most from their parts."""
    found = top_phrases(find_collocations(documents(spark, root)), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

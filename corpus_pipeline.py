"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes the documents its predecessor kept, as a written table, and applies one operator of
``quartermart.llm``. All but the last return the columns of ``documents``; the last returns the blocks
of the mixed corpus.

Every stage returns each kept row once for each time it came in, except that the near-copy stage keeps one
row of each group. Texts that are null or hold no letter leave with the first stage. No stage changes other
columns than ``text`` and ``n_chars``, whatever their names, and an empty table stays empty throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm.decontaminate import drop_contaminated
from quartermart.llm.jaccard import similarity_groups
from quartermart.llm.language import keep_known_language, train_languages
from quartermart.llm.linededup import drop_repeated_lines
from quartermart.llm.mixing import Mixture
from quartermart.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are in no language found among the documents' labels."""
    return keep_known_language(docs, train_languages(docs))


def unique_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier document also holds."""
    hidden = {c: f"own column {i}" for i, c in enumerate(docs.columns) if c in ("n_lines", "n_dropped")}
    cut = drop_repeated_lines(docs.withColumnsRenamed(hidden))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*(F.col(hidden.get(c, c)).alias(c) for c in docs.columns))


def unique_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word shingles, similarity 0.8."""
    groups = similarity_groups(docs, size=5, percent=80)
    copies = groups.where("component != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources by weight into blocks of the training corpus."""
    return Mixture(docs, block=256).blocks()


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_copies", unique_documents),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name}")
    return docs

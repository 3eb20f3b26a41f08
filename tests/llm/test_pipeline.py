"""The whole pipeline on a small corpus that holds something for every stage to find."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.samples import words


def test_every_stage_removes_what_it_is_for(spark, tmp_path):
    r = random.Random(21)
    parts = {"en": ["tion", "ing", "the", "er", "an", "of"], "fr": ["eau", "ch", "ou", "que", "lle", "ai"]}
    prose = lambda lang, n: " ".join("".join(r.choices(parts[lang], k=r.randint(1, 4))) for _ in range(n))
    line = "this very same line stands in many documents"
    rows = [(i, prose(lang, 120) + (f"\n{line}" if i % 4 == 0 else ""), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    copy, item = rows[3][1].split(" "), prose("en", 30)
    copy[50] = "changed"
    rows += [(100, rows[2][1], "en"), (101, " ".join(copy), "fr"), (102, f"{prose('en', 60)} {item}", "en"), (103, None, "en"), (104, "12 34 56", None), (105, "", None)]
    docs = [(i, t, lang, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), f"own {i}") for i, t, lang in rows]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, n_lines string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
        found[name] = {x["doc_id"]: x for x in kept.collect()}
    clean = set(range(80))
    assert set(found["language"]) == clean | {100, 101, 102}
    assert [i for i, x in found["lines"].items() if line in x["text"]] == [0]
    assert all(x["n_lines"] == f"own {i}" and x["n_chars"] == len(x["text"]) for i, x in found["lines"].items())
    assert not found["lines"][100]["text"]  # nothing is left of an exact copy
    assert set(found["near_copies"]) - {100} == clean | {102} and set(found["benchmarks"]) - {100} == clean

    blocks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {w for x in found["benchmarks"].values() for w in words(x["text"])}
    assert blocks and {w for b in blocks for w in words(b["text"])} <= left


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).count()

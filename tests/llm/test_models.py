"""Language, URL, quality and scoring models: held-out accuracy, exact counts and plain re-computation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quartermart.llm import scoring
from quartermart.llm.charmodel import Scorer, escape_costs
from quartermart.llm.language import identify_language, train_languages
from quartermart.llm.perplexity import kneser_ney_costs, judge_quality
from quartermart.llm.pii import PROPOSED, spans
from quartermart.llm.scoring import score_texts
from quartermart.llm.trie import EliasFano
from quartermart.llm.urls import filter_urls
from tests.llm.samples import LOWER, SCHEMA, documents, words


def test_every_context_shares_out_all_probability():
    r = np.random.default_rng(2)
    grams = np.unique(r.integers(0, 1 << 24, 3000))
    n = r.integers(1, 9, len(grams)).astype(float)
    for costs in (escape_costs(grams, n, lambda n, total, kinds, below: (n + kinds * below) / (total + kinds)), kneser_ney_costs(grams, n)):
        assert np.allclose(np.exp2(-costs.lower).reshape(-1, 64).sum(1), 1)
        scorer = Scorer({"x": costs})
        context = int(grams[0] >> 6)
        lower = np.exp2(-costs.escape[context] - costs.lower[(context % 4096) * 64 + np.arange(64)])
        own = grams[grams >> 6 == context]
        lower[own & 63] = np.exp2(-scorer.seen[np.searchsorted(scorer.grams, own), 0])
        assert abs(lower.sum() - 1) < 1e-3


def test_held_out_texts_get_their_language(spark):
    r = random.Random(4)
    parts = {"xx": ["tion", "ing", "the", "er", "an"], "yy": ["eau", "ch", "ou", "que", "lle"]}
    text = lambda lang: " ".join("".join(r.choice(parts[lang]) for _ in range(3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 34 !", None)], docs.schema)
    found = {r["doc_id"]: r for r in identify_language(docs.where("doc_id >= 60").union(odd), model).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] and 0 <= found[i]["lang_score"] <= 1 for i in range(60, 80))
    assert {found[i]["lang_pred"] for i in (100, 101, 102)} == {"und"}
    assert train_languages(docs.limit(0)) is None
    assert identify_language(docs, None).select("lang_pred").distinct().first()[0] == "und"


def test_every_label_is_learned(spark):
    r = random.Random(7)
    pairs = ["".join(r.sample("abcdefghijklmnopqrstuvwxyz", 4)) for _ in range(70)]
    text = lambda k: " ".join("".join(r.choice((pairs[k][:2], pairs[k][2:])) for _ in range(3)) for _ in range(30))
    rows = [(i, text(i % 70), f"l{i % 70:02}") for i in range(210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = docs.where("doc_id < 140")
    found = identify_language(docs.where("doc_id >= 140"), train_languages(known)).collect()
    assert len(found) == 70 and all(r["lang_pred"] == r["lang"] and 0.5 < r["lang_score"] <= 1 for r in found)
    few = docs.where("lang < 'l06'")
    one, several = ({r["doc_id"]: r for r in identify_language(few, train_languages(few, group=n)).collect()} for n in (64, 2))
    assert all(one[i]["lang_pred"] == several[i]["lang_pred"] and math.isclose(one[i]["lang_score"], several[i]["lang_score"]) for i in one)


def test_urls_follow_rules_first_and_the_models_elsewhere(spark):
    rows = [f"http://news{i}.com/a/{i}" for i in range(80)] + [f"http://pills{i}.net/buy/{i}" for i in range(80)]
    rows += ["HTTP://WWW.News1.ORG/a/7?x", "https://pills3.org/buy/9#t", None, "no address", "http://"]
    got = filter_urls(spark.createDataFrame([(u,) for u in rows], "url string"), [("com/", "allow"), ("net/", "block")]).collect()
    by = {r["url"]: r for r in got}
    assert all(r["verdict"] == ("allow" if ".com" in r["url"] else "block") for r in got if r["rule"])
    assert (by[rows[160]]["host"], by[rows[160]]["path"], by[rows[160]]["verdict"]) == ("www.news1.org", "/a/7", "allow")
    assert by[rows[161]]["verdict"] == "block" and by[None]["host"] == by["no address"]["path"] == ""


def measures(text):
    own, lines = words(text), (text or "").split("\n")
    windows = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
    covered = {k + j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(3)}
    dup = sum(bool(words(x)) and x in lines[:k] for k, x in enumerate(lines))
    return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered)


def test_quality_measures_and_bands(spark):
    r = random.Random(5)
    junk = "".join(r.choice("qxzjkwvQ#7") for _ in range(3000)).replace("7", " ")
    rows = documents(200) + [(5000, junk, "en", "s", "", 0), (5001, "same line\n" * 3 + "a # b", None, "s", "", 0)]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        want = measures(text)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert not got[5000]["kept"] and sum(r["kept"] for r in got.values()) > 100


def test_quality_bands_reject_symbols_and_mixed_languages(spark):
    r = random.Random(9)
    parts = {"en": ["tion", "ing", "the", "er", "an", "of", "st"], "fr": ["eau", "ch", "ou", "que", "lle", "é", "ai"]}
    prose = lambda lang, n: ["".join(r.choices(parts[lang], range(7, 0, -1), k=r.randint(1, 3))) for _ in range(n)]
    rows = [("clean", " ".join(prose(lang, r.randint(60, 300))), lang) for lang in ("en", "fr") for _ in range(300)]
    # deliberately spoiled texts, made up for the test
    rows += [("symbols", " ".join(w + "$" * 12 for w in prose("en", 150)), "en") for _ in range(12)]
    rows += [("symbols", " | ".join("".join(r.choices(parts[lang], k=5)) for _ in range(150)), lang) for lang in ("en", "fr") for _ in range(12)]
    rows += [("mixed", " ".join(prose("en", 80) + prose("fr", 160)), "en") for _ in range(5)]
    judged = judge_quality(spark.createDataFrame(rows, "kind string, text string, lang string")).collect()
    kept = {kind: [r["kept"] for r in judged if r["kind"] == kind] for kind in ("clean", "symbols", "mixed")}
    assert not any(r["base_failed"] for r in judged)
    assert sum(kept["clean"]) >= 0.98 * len(kept["clean"]) and not any(kept["symbols"] + kept["mixed"])
    assert all(r["bits_per_byte"] > r["band_high"] for r in judged if r["kind"] in ("symbols", "mixed"))


def test_every_language_has_its_own_perplexity_model(spark):
    r = random.Random(8)
    parts = [["".join(r.sample("abcdefghijklmnopqrstuvwxyz", 2)) for _ in range(6)] for _ in range(70)]
    prose = lambda k: " ".join("".join(r.choices(parts[k], range(6, 0, -1), k=r.randint(2, 5))) for _ in range(200))
    texts = [(k % 70, prose(k % 70)) for k in range(70 * 12)]
    rows = [(f"l{k:02}", text, "own", 1.0) for k, text in texts] + [(f"l{(k + 1) % 70:02}", text, "foreign", 1.0) for k, text in texts[:70]]
    judged = judge_quality(spark.createDataFrame(rows, "lang string, text string, kind string, band_low double").withColumn("text_id", F.crc32(F.col("text").cast("binary")))).collect()
    own = {r["text_id"]: r for r in judged if r["kind"] == "own"}
    assert sum(r["kept"] for r in own.values()) > 0.97 * 840
    # a shared model would give the same text the same cost
    assert all(abs(r["bits_per_byte"] - own[r["text_id"]]["bits_per_byte"]) > 1e-6 for r in judged if r["kind"] == "foreign")



def test_scores_use_exact_counts_and_better_context(spark):
    rows = documents(150)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert {r["n_known"] for r in score_texts(docs, F.lit(False)).collect()} == {0}


def test_scores_use_every_pair_and_triple(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK", 3000, raising=False)  # several blocks and shards
    monkeypatch.setattr(scoring, "SHARD", 2000, raising=False)
    monkeypatch.setattr(scoring, "HEAD", 500)  # most words are coded by their hash
    r = random.Random(8)
    vocabulary = [f"w{k}" for k in range(9000)]
    r.shuffle(vocabulary)
    texts = [" ".join(vocabulary[k : k + 60]) for k in range(0, 9000, 30)] + ["w1 w2 w1 w2 w1", "new w3 w4", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}

    own = [["<start>", *text.split(), "<end>"] for text in texts]
    grams = [Counter(tuple(t[k : k + n]) for i, t in enumerate(own) if i % 4 for k in range(n == 1, len(t) - n + 1)) for n in (1, 2, 3)]
    context = [Counter(), Counter()]
    kinds = [Counter(), Counter()]
    for n in (0, 1):
        for gram, count in grams[n + 1].items():
            context[n][gram[:-1]] += count
            kinds[n][gram[:-1]] += 1
    total = sum(grams[0].values())
    for i, t in enumerate(own):
        want = 0.0
        for k in range(1, len(t)):
            p = (grams[0][t[k],] + 0.5) / (total + 0.5 * (len(grams[0]) + 1))
            for n in (0, 1):
                before = tuple(t[k - n - 1 : k])
                if k > 1 and context[n][before]:
                    p = (max(grams[n + 1][(*before, t[k])] - 0.75, 0) + 0.75 * kinds[n][before] * p) / context[n][before]
            want += math.log10(p)
        assert math.isclose(got[i], want, rel_tol=1e-9)


def test_secrets_are_marked_to_their_end(spark):
    value = "a1B2" * 500  # made up for the test
    found = spark.createDataFrame([(f"token={value} end",)], "text string").select(spans(F.col("text"), PROPOSED["secret"]).alias("s")).first()["s"]
    assert [(s["start"], s["end"]) for s in found] == [(5, 6 + len(value))]


def test_elias_fano_finds_exactly_its_values():
    r = np.random.default_rng(6)
    for top in (10, 5000, 1 << 40, 1 << 63):
        values = np.unique(r.integers(0, top, 3000, dtype=np.uint64))
        asked = np.concatenate([values, r.integers(0, top, 3000, dtype=np.uint64), np.array([top], np.uint64)])
        at = np.minimum(np.searchsorted(values, asked), len(values) - 1)
        assert (EliasFano.build(values).find(asked) == np.where(values[at] == asked, at, -1)).all()

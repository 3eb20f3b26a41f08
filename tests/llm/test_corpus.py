"""Personal data, benchmark passages and source mixing against plain re-computation."""

from __future__ import annotations

import re
import time

from quartermart.llm.decontaminate import drop_contaminated, find_contamination
from quartermart.llm.mixing import Mixture
from quartermart.llm.pii import find_personal_data, spell
from tests.llm.samples import LOWER, SCHEMA, documents, words

# Addresses, numbers and secrets below are made up for the tests.
TEXTS = {
    "a@b.c_d@e.f x@y.z": "email:0:5,email:5:11,email:12:17",
    "1.2.3.4.5.6.7.8.9 300.1.1.1 001.2.3.4": "ip:0:7,ip:8:15,ip:28:37",
    "4111 1111 1111 1111  4111-1111-1111-1112": "card:0:19",
    "é +1 (234) 567-8901 +12": "phone:2:19",
    "\ufdd0é@x.y\ufdd1 \U0001f600 a@b.cd": "email:10:16",
    "1 " * 30000: "",
    "+" * 20000 + "1" * 20000: "",
    "": "",
}


def test_fixed_patterns_find_exact_spans(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in find_personal_data(docs).select("doc_id", spell("base").alias("s")).collect()}
    assert got == {**dict(enumerate(TEXTS.values())), 99: ""}


def test_classifier_adds_secrets_and_keeps_fixed_spans(spark):
    plain = [f"some words here and token = \"{i:x}9f3ab77c{i * 7919:x}ddee01\" then mail a{i}@mail.example" for i in range(30)]
    docs = spark.createDataFrame([*enumerate(plain), (99, "key facts: nothing = here")], "doc_id long, text string")
    got = {r["doc_id"]: (r["b"], r["s"]) for r in find_personal_data(docs).select("doc_id", spell("base").alias("b"), spell("spans").alias("s")).collect()}
    assert all("secret:" in got[i][1] and got[i][0] in got[i][1] for i in range(30)) and got[99] == ("", "")


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    # addresses made up for the test
    text = lambda n: " ".join(f"a{i}@mail{i % 7}.example" for i in range(n))
    docs = spark.createDataFrame([(1, text(40000)), (2, text(3))], "doc_id long, text string")
    began = time.monotonic()
    found = {r["doc_id"]: r["base"] for r in find_personal_data(docs).collect()}
    assert time.monotonic() - began < 60
    want, at = [], 0
    for word in text(40000).split(" "):
        want.append((at, at + len(word)))
        at += len(word) + 1
    assert [(s["start"], s["end"]) for s in found[1]] == want and len(found[2]) == 3


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_windows_are_found_exactly(spark):
    rows = documents(60)
    items = [(k, " ".join(words(rows[k * 5][1])[:20])) for k in range(8)] + [(50, "CHANGED"), (51, None), (52, "..."), (53, "never seen anywhere")]
    windows = {}
    for item, text in items:
        own = plain_words(text)
        for k in range(max(1, len(own) - 12)) if own else []:
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    want = {}
    for i, text, *_ in rows:
        own, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        want[i] = (len(own), len(hit), found, bool(hit) and 20 * len(hit) >= len(own))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"]), r["contaminated"]) for r in find_contamination(docs, benchmark).collect()}
    assert got == want
    named = docs.withColumnRenamed("lost_lines", "contaminated_key")  # a name that the operator uses itself
    assert drop_contaminated(named, benchmark).columns == named.columns
    assert {r["doc_id"] for r in drop_contaminated(named, benchmark).collect()} == {i for i, x in want.items() if not x[3]}
    assert not find_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_sources_meet_their_targets(spark):
    rows = documents()
    mix = Mixture(spark.createDataFrame(rows, SCHEMA), block=16, shard_blocks=50)
    taken = mix.taken().collect()
    assert len(taken) == len(rows) and sum(r["size"] for r in taken) == sum(len(words(x[1])) for x in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in taken)
    source = {i: s for i, _, _, s, *_ in rows}
    for name in set(source.values()):
        own = [r for r in taken if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 1 and own[0]["target"] <= 2 * own[0]["source_size"]
    blocks = mix.blocks().collect()
    assert all(len(words(b["text"])) == b["n_words"] <= 16 for b in blocks) and len({b["shard"] for b in blocks}) > 1
    assert sum(b["n_words"] for b in blocks) == sum(r["taken"] for r in taken)
    assert not Mixture(spark.createDataFrame([], SCHEMA)).taken().count()


def test_taken_blocks_are_never_broadcast(spark):
    mix = Mixture(spark.createDataFrame(documents(), SCHEMA), block=16)
    for df in (mix.taken(), mix.blocks()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"(\w+Join) \[source_key#\d+, block#\d+L\]", plan) == ["SortMergeJoin"]

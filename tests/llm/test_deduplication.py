"""Line, passage and near-copy deduplication against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from quartermart.llm.components import components
from quartermart.llm.jaccard import pair_signatures, similarity_groups
from quartermart.llm.linededup import PerfectHash, drop_repeated_lines
from quartermart.llm.substring import SECTION, drop_repeated_passages
from tests.llm.samples import LOWER, SCHEMA, documents, words

BLANK = " \t\n\x0b\x0c\r"


def test_repeated_lines_stay_in_the_first_document_only(spark):
    rows = documents()
    key = lambda line: line.strip(BLANK).translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()} == want
    assert {"lang", "source", "lost_lines"} <= set(got.columns)


def test_repeated_passages_stay_where_they_first_start(spark):
    rows = documents()
    seen, want = set(), {}
    for i, text, *_ in sorted(rows):
        own, gone = words(text), set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        want[i] = (None if text is None else " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    for cells in (SECTION, 1 << 22):  # a sketch that is too small costs work but never a repeat
        got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), cells=cells)
        assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got.collect()} == want


def groups_by_force(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similarity_groups_lose_no_link(spark):
    rows = documents()
    base = " ".join(f"w{k}" for k in range(150)).split()
    for k in range(60):  # near copies of one text, of which only some are similar enough to each other
        own = list(base)
        for place in range(k % 7):
            own[(k * 37 + place * 19) % 150] = f"other{k}-{place}"
        rows.append((1000 + k, " ".join(own), None, None, "", 0))
    got = similarity_groups(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in got.collect()} == groups_by_force(rows, 4, 85)


def test_pair_signatures_meet_whatever_is_missing():
    r = np.random.default_rng(3)
    for _ in range(50):
        whole = r.integers(0, 1 << 62, 100, dtype=np.uint64)
        own = np.delete(whole, r.choice(100, 8, replace=False))  # in the same order, eight missing
        a, b = (np.concatenate([x for x, _ in pair_signatures(x, len(x) - -(-len(x) * 85 // 100) + 1, {6})]) for x in (whole, own))
        assert Counter(a.tolist()) & Counter(b.tolist())


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    table = PerfectHash.unpack(*PerfectHash.build(keys).pack())
    assert sorted(table.number(keys)) == list(range(len(keys)))


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in got.collect()} == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(none).count() == drop_repeated_passages(none, cells=SECTION).count() == similarity_groups(none, cells=SECTION).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    text = " ".join(f"word{k}" for k in range(60))
    twice = spark.createDataFrame([(1, text, None, None, "", 0)] * 2 + [(None, text, None, None, "", 0)], SCHEMA)
    assert [r["text"] for r in drop_repeated_lines(twice).collect()] == [text] * 3
    assert [r["n_removed"] for r in drop_repeated_passages(twice, cells=SECTION).collect()] == [0] * 3
    assert [r["component"] for r in similarity_groups(twice, cells=SECTION).collect()] == [1, 1]


def test_patterned_lines_and_words_stay_apart(spark):
    turn = lambda a, b: "".join(b if bin(k).count("1") % 2 else a for k in range(1024))  # such patterns cancel out in polynomial hashes
    rows = [(i, text, None, None, "", 0) for i, text in enumerate([turn("a", "b"), turn("b", "a"), turn("ab", "ba"), turn("ba", "ab")])]
    long = [(i + 10, f"{t} " + " ".join(f"w{k}" for k in range(19)), None, None, "", 0) for i, t, *_ in rows]
    docs = spark.createDataFrame(rows + long, SCHEMA)
    assert not drop_repeated_lines(docs).where("n_dropped > 0").count()
    assert not drop_repeated_passages(docs, cells=SECTION).where("n_removed > 0").count()
    assert similarity_groups(spark.createDataFrame(rows, SCHEMA), cells=SECTION).where("component = doc_id").count() == 4

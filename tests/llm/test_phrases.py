"""Collocations against counting every phrase in a dictionary."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from quartermart.llm.phrases import Permutation, find_collocations, pack_filter, top_phrases, unpack_filter
from tests.llm.samples import LOWER, SCHEMA, documents


def phrases_by_force(rows, least):
    count, size = {}, Counter()
    for _, text, lang, *_ in rows:
        own = count.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in count.items():
        often = {p: n for p, n in own.items() if n >= least and len(p) > 1}
        for p, a in often.items():
            score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            inside = (q for q in often if len(q) > len(p) and 5 * often[q] >= 4 * a and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(inside):
                found.add((lang, " ".join(p), a, l, r, size[lang], score))
    return found


def test_collocations_equal_brute_force(spark):
    rows = [x for x in documents() if len(x[1] or "") < 30000]
    rows += [(9000 + i, f"Strong tea, new york city! the New  York\tcity hall;the cat{i % 3}", "en", None, "", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block, shard in ((1 << 21, 1 << 22), (500, 300)):  # one block and shard a task, then many
        got = find_collocations(docs, min_count=4, block=block, per_shard=shard)
        assert {tuple(r) for r in got.collect()} == phrases_by_force(rows, 4)
    top = top_phrases(got, 5).collect()
    for lang in ("en", "fr", "und"):
        want = sorted((x for x in phrases_by_force(rows, 4) if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:5]
        assert [r["phrase"] for r in sorted(top, key=lambda r: r["rank"]) if r["lang"] == lang] == [x[1] for x in want]
    assert not find_collocations(docs.limit(0)).count() and not find_collocations(docs.where("text is null")).count()


def test_filters_lose_nothing():
    r = np.random.default_rng(4)
    for bits in (1, 2, 7, 9, 16, 33, 50, 63, 64):
        for n in (0, 1, 5, 300, 5000):
            raw = np.unique(r.integers(0, (1 << bits) - 1, n, dtype=np.uint64, endpoint=True))
            spread = Permutation(bits).spread(raw)
            assert len(np.unique(spread)) == len(raw) and (Permutation(bits).restore(spread) == raw).all()
            counts = r.choice([1, 2, 254, 255, 256, 1 << 40], len(raw))
            keys, back = unpack_filter(*pack_filter(np.sort(spread), counts, bits), bits)
            assert (keys == np.sort(spread)).all() and (back == counts).all()

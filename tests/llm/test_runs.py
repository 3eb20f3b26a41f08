"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np

from quartermart.llm.runs import collapse_runs, find_runs
from quartermart.llm.text import mix
from tests.llm.samples import SCHEMA, documents, words


def runs_by_force(own):
    found = {}
    for period in range(1, len(own) // 3 + 1):
        k = 0
        while k < len(own) - period:
            start = k
            while k < len(own) - period and own[k] == own[k + period]:
                k += 1
            if k + period - start >= max(24, 3 * period):
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def periodic(r, size):
    """Made-up letters with runs inside runs."""
    own = []
    while len(own) < size:
        part = [r.randint(0, r.choice([0, 1, 3, 50])) for _ in range(r.choice([1, 2, 3, 7, 8, 9, 17, 40]))]
        part = part * r.randint(1, 5) + [r.randint(0, 3)] * r.randint(0, 2)
        own += part * r.choice([1, 1, 2, 3, 4, 9])
    return own[:size]


def test_runs_equal_brute_force():
    r = random.Random(11)
    for k in range(400):
        own = periodic(r, r.choice([20, 30, 100, 300, 700]))
        start, length, period = find_runs(mix(np.array(own, np.uint64) + np.uint64(1)))
        assert sorted(zip(start.tolist(), period.tolist(), length.tolist())) == runs_by_force(own), own


def test_runs_collapse_to_their_first_period(spark):
    r = random.Random(12)
    rows = documents(40) + [(5000 + k, " \n".join(f"w{x}" for x in periodic(r, 300)), None, None, "", 0) for k in range(40)]
    rows = [x for x in rows if len(words(x[1])) < 5000]
    got = {x["doc_id"]: (x["text"], [(s["start"], s["period"], s["length"]) for s in x["runs"]]) for x in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        own, runs = words(text), runs_by_force(words(text))
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert got[i] == (None if text is None else " ".join(w for k, w in enumerate(own) if k not in gone), runs)
    assert not collapse_runs(spark.createDataFrame([], SCHEMA)).count()

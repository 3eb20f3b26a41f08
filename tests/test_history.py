"""Type-2 history on a small made-up host panel, in both change tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

A, B, C = "2025-Q3", "2025-Q4", "2026-Q2"

# Made-up hosts: (host, label, superhost, listing count) for three snapshots of one city.
PANEL = [
    ("h1", A, True, 1), ("h1", B, True, 1), ("h1", C, True, 1),
    ("h2", A, True, 1), ("h2", B, False, 1), ("h2", C, False, 1),
    ("h3", A, False, 1), ("h3", B, False, 1), ("h3", C, True, 1),
    ("h4", A, True, 1), ("h4", B, False, 1), ("h4", C, True, 1),
    ("h5", A, True, 1), ("h5", B, True, 2), ("h5", C, False, 2),
    ("h6", A, True, 1), ("h6", B, None, 1), ("h6", C, False, 1),
    ("h7", A, None, 1), ("h7", B, True, 1), ("h7", C, False, 1),
    ("h8", A, True, 1),
    ("h9", B, False, 1), ("h9", C, False, 1),
]

DEFAULT_STARTS = {"h1": [A], "h2": [A, B], "h3": [A, C], "h4": [A, B, C], "h5": [A, B, C], "h6": [A, C], "h7": [A], "h8": [A], "h9": [B]}
NULL_SAFE_STARTS = {**DEFAULT_STARTS, "h6": [A, B, C], "h7": [A, B, C]}


@pytest.fixture()
def snapshots(spark):
    rows = [(h, "north", q, s, n) for h, q, s, n in PANEL]
    return spark.createDataFrame(rows, "host_id string, city string, quarter_label string, host_is_superhost boolean, host_listings_count int")


def starts(dim):
    out = {}
    for r in dim.orderBy("host_id", "effective_start_quarter").collect():
        out.setdefault(r["host_id"], []).append(r["effective_start_quarter"])
    return out


def check_chain(dim):
    by = {}
    for r in dim.collect():
        by.setdefault((r["host_id"], r["city"]), []).append(r)
    for versions in by.values():
        versions.sort(key=lambda r: r["effective_start_quarter"])
        assert [v["is_current"] for v in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert a["effective_end_quarter"] == b["effective_start_quarter"]
        assert versions[-1]["effective_end_quarter"] is None


def test_preview_is_a_top_k(spark):
    from quartermart.operators.relational import preview

    df = spark.range(100).select((F.col("id") * 37 % 100).alias("v"))
    assert [r[0] for r in preview(df, 3, [F.col("v").desc()]).collect()] == [99, 98, 97]
    assert preview(df, 0, ["v"]).count() == 0

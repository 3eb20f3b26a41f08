"""Days compared, counted and streamed as bits of a block instead of one by one."""

from __future__ import annotations

from datetime import date

import pytest

from quartermart import jobs
from quartermart.streaming import snapshots


def test_a_day_that_arrives_in_two_batches_counts_once(spark, tmp_path):
    schema = "listing_id string, date string, available string, _source_city string, _source_quarter string"
    handle = snapshots.occupancy_delta_handler(str(tmp_path / "days"))
    for n, flag in enumerate("tf"):
        rows = [("1", day, flag if day else "t", "c", "q") for day in ("2024-01-31", "2024-01-30", None)] + [("1", "2024-02-01", "?", "c", "q")]
        handle(snapshots.calendar_day_events(spark.createDataFrame(rows, schema)), n)
    assert [tuple(r) for r in snapshots.occupancy_from_deltas(spark, str(tmp_path / "days")).collect()] == [("c", "q", 3, 2, 2 / 3)]


def test_orphans_need_no_other_calendar_columns(spark, sf001):
    plan = jobs.orphan_calendar_listings(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "minimum_nights" not in plan.split("Relation")[0]

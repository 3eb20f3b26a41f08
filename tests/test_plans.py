"""Physical-plan checks: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quartermart import jobs

#: Tables that jobs build and write: the plan that is written.
BUILT = {
    "clean_listings": "silver_listings", "clean_calendar": "silver_calendar", "build_dim_neighbourhood": "dim_neighbourhood",
    "build_fact_listing_snapshot": "fact_listing_snapshot", "build_fact_calendar_availability": "fact_calendar_availability",
    "build_dim_date": "dim_date", "build_dim_listing_current": "dim_listing_current", "build_dim_host_current": "dim_host_current",
    "build_dim_host_history": "dim_host", "build_dim_listing_history": "dim_listing",
}


def planned(spark, root, name):
    return getattr(jobs.mart(spark, root), BUILT[name]) if name in BUILT else getattr(jobs, name)(spark, root)

BATCH_JOBS = [
    "clean_listings", "clean_calendar", "build_dim_neighbourhood", "build_fact_listing_snapshot",
    "build_fact_calendar_availability", "build_dim_date", "build_dim_listing_current", "build_dim_host_current",
    "build_dim_host_history", "build_dim_listing_history", "dim_host_history_null_safe", "scd2_change_counts",
    "history_summary", "superhost_status_changes", "host_status_as_of", "listing_room_type_changes",
    "avg_price_by_neighbourhood", "price_change_by_neighbourhood", "occupancy_rate_by_city", "occupancy_by_neighbourhood",
    "weekend_occupancy", "monthly_occupancy", "forward_occupancy", "room_type_mix_by_city", "room_type_mix_by_neighbourhood",
    "top_neighbourhoods_by_listing_count", "city_comparison_summary", "host_concentration", "approx_price_quantiles",
    "approx_distinct_hosts", "listing_churn_by_quarter", "listing_lifespans", "unmatched_neighbourhoods",
    "orphan_calendar_listings", "occupancy_by_room_type", "listing_price_changes", "calendar_price_trend", "price_outliers", "host_portfolio_changes", "dedupe_report", "snapshot_counts", "price_null_rate", "calendar_price_coverage",
    "calendar_flag_counts", "room_type_mapping_report", "column_null_profile", "duplicate_conflicts",
    "expected_manifest", "reconcile_files", "unexpected_files",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = plan_text(planned(spark, sf001, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in text, f"{name} uses {bad}"


def test_cleaning_reads_only_needed_columns(spark, sf001):
    text = plan_text(planned(spark, sf001, "clean_listings"))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    for unused in ("description", "listing_url", "license", "name:"):
        assert unused not in schema


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = planned(spark, sf001, "clean_calendar").where(F.col("city") == "alderport")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(_source_city), EqualTo(_source_city,alderport)]" in text


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    tree = plan_text(planned(spark, sf001, "clean_calendar")).split("\n\n")[0]
    nodes = re.findall(r"(Aggregate|Exchange)", tree)  # from the result down to the scan
    assert nodes.index("Exchange") < len(nodes) - 1 and nodes[nodes.index("Exchange") + 1] == "Aggregate"


def test_host_status_join_spreads_a_host_over_keys(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.host_status_as_of(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert re.search(r"hashpartitioning\([^)]*_part", text) and re.search(r"hashpartitioning\([^)]*_p#", text)


@pytest.mark.parametrize("name", ["weekend_occupancy", "monthly_occupancy", "forward_occupancy"])
def test_dated_occupancy_scans_the_calendar_once(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert len(re.findall(r"Location: [^\n]*calendar_snapshots", text)) == 1


@pytest.mark.parametrize("name", ["clean_calendar", "booked_spells", "unbookable_nights", "bookings_between_snapshots", "occupancy_by_room_type"])
def test_calendar_days_are_shuffled_by_month(spark, sf001, name):
    plan = plan_text(planned(spark, sf001, name))
    assert "_month#" in plan and not re.search(r"hashpartitioning\([^)]*\b(date|date_key|day)#", plan)

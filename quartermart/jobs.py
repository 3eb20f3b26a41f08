"""Runnable jobs: each takes a session and the folder holding the raw tables.

The folder holds ``listing_snapshots``, ``calendar_snapshots``, ``neighbourhood_lists``,
``snapshot_manifest`` and ``landed_files`` as Parquet. Questions return a
lazy DataFrame over the whole input; jobs that build tables (and the file gate, history steps
and clustered copies) write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quartermart.plans import bookings, demand, gold, history, operators, questions, quality, silver
from quartermart.plans import inputs as raw_inputs
from quartermart.plans.mart import BASE_VIEWS, Mart, RawSnapshots, cluster_tables, register_views, view_schemas, write_layer, write_mart
from quartermart.plans.host_spans import host_summaries, hosts_over_spans
from quartermart.plans.joinable import snapshot_coverage, store_bucketed
from quartermart.plans.prices import estimate_prices
from quartermart.plans.published import SNAPSHOT, PublishedMart, second_snapshot
from quartermart.plans.repair import neighbourhood_repairs, repaired_fact
from quartermart.session import job_folder
from quartermart.sources import landing
from quartermart.sources.published import Change, PublishedTables


def mart(spark: SparkSession, root: str) -> Mart:
    return Mart(RawSnapshots.from_folder(spark, root))


def build(spark: SparkSession, root: str, table: str, out_root: str | None = None) -> DataFrame:
    """Build one table of the mart, replace its stored copy, and return that read back."""
    return write_layer(getattr(mart(spark, root), table), out_root or job_folder(spark, "mart"), table)


def now_utc() -> datetime:
    """The current instant, timezone-aware in UTC, so it means the same in any session time zone."""
    return datetime.now(timezone.utc).replace(microsecond=0)


# Silver
def clean_listings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "silver_listings", out_root)


def clean_calendar(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "silver_calendar", out_root)


# Gold
def build_dim_neighbourhood(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_neighbourhood", out_root)


def build_fact_listing_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "fact_listing_snapshot", out_root)


def repair_neighbourhood_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the listing snapshot fact with recovered neighbourhood keys, and report every name that had none."""
    m, out = mart(spark, root), out_root or job_folder(spark, "mart")
    repairs = write_layer(neighbourhood_repairs(m.silver_listings, m.dim_neighbourhood), out, "neighbourhood_repairs")
    write_layer(repaired_fact(m.silver_listings, m.dim_neighbourhood, repairs), out, "fact_listing_snapshot")
    return repairs


def build_fact_calendar_availability(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "fact_calendar_availability", out_root)


def build_dim_date(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_date", out_root)


def calendar_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return gold.calendar_date_bounds(silver.calendar_dates(raw_inputs.raw(spark, root, raw_inputs.CALENDAR)))


def build_dim_listing_current(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_listing_current", out_root)


def build_dim_host_current(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_host_current", out_root)


# History
def build_dim_host_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_host", out_root)


def build_dim_listing_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return build(spark, root, "dim_listing", out_root)


def dim_host_history_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return history.dim_host(mart(spark, root).fact_listing_snapshot, null_safe=True)


def dim_listing_history_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return history.dim_listing(mart(spark, root).fact_listing_snapshot, null_safe=True)


def snapshot_labels(spark: SparkSession, root: str) -> DataFrame:
    return history.history_labels(mart(spark, root).fact_listing_snapshot)


def scd2_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.scd2_change_counts(mart(spark, root).fact_listing_snapshot)


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return history.history_summary(m.dim_host, m.dim_listing)


def lost_superhost(spark: SparkSession, root: str) -> DataFrame:
    return history.lost_superhost(mart(spark, root).dim_host)


def gained_superhost(spark: SparkSession, root: str) -> DataFrame:
    return history.gained_superhost(mart(spark, root).dim_host)


def superhost_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.superhost_status_changes(mart(spark, root).dim_host)


def host_portfolio_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.host_portfolio_changes(mart(spark, root).dim_host)


def host_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return history.host_status_as_of(m.fact_listing_snapshot, m.dim_host)


def listing_room_type_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_room_type_changes(mart(spark, root).dim_listing)


# Questions
def avg_price_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.avg_price_by_neighbourhood(m.fact_listing_snapshot, m.dim_neighbourhood)


def price_change_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    return questions.price_change_by_neighbourhood(avg_price_by_neighbourhood(spark, root))


def occupancy_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    return questions.occupancy_rate_by_city(mart(spark, root).calendar_day_status)


def occupancy_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.occupancy_by_neighbourhood(m.calendar_day_status, m.fact_listing_snapshot, m.dim_neighbourhood)


def weekend_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return questions.weekend_occupancy(mart(spark, root).calendar_day_status)


def monthly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return questions.monthly_occupancy(mart(spark, root).calendar_day_status)


def forward_occupancy(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.forward_occupancy(m.calendar_day_status, m.raw.manifest)


def booked_spells(spark: SparkSession, root: str) -> DataFrame:
    return demand.booked_spells(mart(spark, root).calendar_day_status)


def bookings_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    snapshots = m.raw.calendar.selectExpr("_source_city as city", "_source_quarter as quarter_label")
    return demand.bookings_between_snapshots(m.calendar_day_status, snapshots)


def booked_value_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return demand.booked_value_by_neighbourhood(m.calendar_day_status, m.fact_listing_snapshot, m.dim_neighbourhood)


def unbookable_nights(spark: SparkSession, root: str) -> DataFrame:
    return demand.unbookable_nights(mart(spark, root).silver_calendar)


def superhost_effect(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return demand.superhost_effect(m.fact_listing_snapshot, history.host_status_as_of(m.fact_listing_snapshot, m.dim_host), m.calendar_day_status)


def predict_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.predict_bookings(mart(spark, root).calendar_day_status)


def operator_groups(spark: SparkSession, root: str) -> DataFrame:
    return operators.operator_groups(raw_inputs.raw(spark, root, raw_inputs.LISTINGS))


def occupancy_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.occupancy_by_room_type(m.calendar_day_status, m.fact_listing_snapshot)


def calendar_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return questions.calendar_price_trend(raw_inputs.raw(spark, root, raw_inputs.CALENDAR))


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return questions.listing_price_changes(mart(spark, root).silver_listings)


def room_type_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    return questions.room_type_mix_by_city(mart(spark, root).fact_listing_snapshot)


def room_type_mix_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.room_type_mix_by_neighbourhood(m.fact_listing_snapshot, m.dim_neighbourhood)


def top_neighbourhoods_by_listing_count(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.top_neighbourhoods_by_listing_count(m.fact_listing_snapshot, m.dim_neighbourhood)


def city_comparison_summary(spark: SparkSession, root: str) -> DataFrame:
    return questions.city_comparison_summary(mart(spark, root).fact_listing_snapshot)


def host_concentration(spark: SparkSession, root: str) -> DataFrame:
    return questions.host_concentration(mart(spark, root).fact_listing_snapshot)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return questions.approx_price_quantiles(mart(spark, root).fact_listing_snapshot)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.price_outliers(m.fact_listing_snapshot, m.dim_neighbourhood)


def estimate_missing_prices(spark: SparkSession, root: str) -> DataFrame:
    """A price for every listing snapshot, learned from all prices but its own."""
    return estimate_prices(mart(spark, root).silver_listings)


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    return questions.approx_distinct_hosts(mart(spark, root).fact_listing_snapshot)


def listing_churn_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return questions.listing_churn_by_quarter(mart(spark, root).silver_listings)


def listing_lifespans(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.listing_lifespans(m.silver_listings, m.raw.manifest)


def unmatched_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.unmatched_neighbourhoods(m.silver_listings, m.dim_neighbourhood)


def orphan_calendar_listings(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return questions.orphan_calendar_listings(m.calendar_day_status, m.silver_listings)


# Quality profiles
def dedupe_report(spark: SparkSession, root: str) -> DataFrame:
    m = mart(spark, root)
    return quality.dedupe_report(m.raw.listings, m.silver_listings, m.raw.calendar, m.silver_calendar)


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).snapshot_counts()


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).table_counts()


def price_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_null_rate(raw_inputs.raw(spark, root, raw_inputs.LISTINGS))


def calendar_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_price_coverage(raw_inputs.raw(spark, root, raw_inputs.CALENDAR))


def calendar_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_flag_counts(raw_inputs.raw(spark, root, raw_inputs.CALENDAR))


def room_type_mapping_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.room_type_mapping_report(raw_inputs.raw(spark, root, raw_inputs.LISTINGS))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_null_profile(
        raw_inputs.raw(spark, root, raw_inputs.LISTINGS), raw_inputs.raw(spark, root, raw_inputs.CALENDAR)
    )


def values_lost_in_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return quality.values_lost_in_cleaning(
        raw_inputs.raw(spark, root, raw_inputs.LISTINGS), raw_inputs.raw(spark, root, raw_inputs.CALENDAR)
    )


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_conflicts(
        raw_inputs.raw(spark, root, raw_inputs.LISTINGS), raw_inputs.raw(spark, root, raw_inputs.CALENDAR)
    )


# Landing area
def expected_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.expected_manifest(raw_inputs.raw(spark, root, raw_inputs.MANIFEST)).select(
        "dataset", "city", "quarter_label", "expected_folder"
    )


def reconcile_files(spark: SparkSession, root: str) -> DataFrame:
    expected = expected_manifest(spark, root)
    landed = raw_inputs.raw(spark, root, raw_inputs.LANDED)
    return landing.reconcile_files(expected, landed).drop("expected_folder")


def unexpected_files(spark: SparkSession, root: str) -> DataFrame:
    expected = expected_manifest(spark, root)
    return landing.unexpected_files(expected, raw_inputs.raw(spark, root, raw_inputs.LANDED))


def validate_snapshot_files(spark: SparkSession, root: str, run_ts: datetime | None = None, audit_path: str | None = None) -> DataFrame:
    """Append this run's audit rows to the audit table and fail when a file is missing."""
    expected = expected_manifest(spark, root)
    reconciled = landing.reconcile_files(expected, raw_inputs.raw(spark, root, raw_inputs.LANDED))
    audit = audit_path or f"{job_folder(spark, 'audit')}/audit"
    return landing.file_gate(reconciled, audit, run_ts or now_utc())


# Stored mart
def serving_view_schemas(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the mart, register its serving views over the stored tables, and report their columns."""
    m = mart(spark, root)
    written = write_mart(m, out_root or job_folder(spark, "mart"))
    register_views(written, m.raw.manifest)
    return view_schemas(spark, BASE_VIEWS)


def cluster_gold_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the mart, then clustered copies of three gold tables, and compare each copy."""
    out = out_root or job_folder(spark, "mart")
    written = write_mart(mart(spark, root), out)
    return cluster_tables(spark, out, written)


def publish_audited_mart(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build all ten tables beside the published ones, audit them, and switch to them together if they are sound."""
    published = PublishedMart(spark, out_root or job_folder(spark, "published"))
    return published.publish(published.prepare(RawSnapshots.from_folder(spark, root)))


def withdraw_snapshot(spark: SparkSession, root: str, snapshot: tuple[str, str] | None = None) -> DataFrame:
    """Publish the mart, then take one (city, label) snapshot out of it again and report the rows that changed.

    By default that is the second snapshot of the first city.
    """
    raw = RawSnapshots.from_folder(spark, root)
    published = PublishedMart(spark, job_folder(spark, "published"))
    published.publish(published.prepare(raw))
    return published.withdraw(raw, *(snapshot or second_snapshot(raw.listings)))


def distinct_hosts_over_spans(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store one summary of hosts for each snapshot, then answer every span of snapshots from the summaries."""
    store, name = PublishedTables(spark, out_root or job_folder(spark, "host-summaries")), "host_summaries"
    summaries = host_summaries(mart(spark, root).silver_listings)
    store.publish(Change(store.stage({name: summaries}, {name: SNAPSHOT}), {}))
    return hosts_over_spans(store.read(name, summaries.schema))


def store_joinable_facts(spark: SparkSession, root: str, out_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store both facts in matching buckets, and compare per snapshot which of their rows meet.

    ``buckets`` defaults to the session's number of shuffle partitions; for lasting copies choose it so
    that a bucket of the calendar fits into a task.
    """
    m, out = mart(spark, root), out_root or job_folder(spark, "joinable")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listings, calendar = (store_bucketed(getattr(m, t), f"{out}/{t}", n) for t in ("fact_listing_snapshot", "fact_calendar_availability"))
    return snapshot_coverage(listings, calendar)

"""Properties on random small inputs, checked against brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermart import jobs
from quartermart.operators.dedupe import dedupe
from quartermart.operators.scd2 import scd2_history

LABELS = ["2024-Q3", "2024-Q4", "2025-Q1", "2025-Q2", "2025-Q3"]

panel = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),
        st.sampled_from(LABELS),
        st.sampled_from([True, False, None]),
        st.sampled_from([1, 2, None]),
    ),
    min_size=1,
    max_size=30,
    unique_by=lambda r: (r[0], r[1]),
)


def brute_force_history(rows, null_safe):
    """Walk each key's snapshots in label order, carrying the stored version."""
    out = []
    for key in sorted({r[0] for r in rows}):
        snaps = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        versions = []
        for _, label, s, n in snaps:
            if not versions:
                versions.append([label, s, n])
                continue
            cur = versions[-1]
            if null_safe:
                changed = (cur[1], cur[2]) != (s, n)
            else:
                changed = any(a is not None and b is not None and a != b for a, b in ((cur[1], s), (cur[2], n)))
            if changed:
                versions.append([label, s, n])
        for i, (start, s, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((key, "x", s, n, start, end, end is None))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=panel, null_safe=st.booleans())
def test_history_equals_brute_force_fold(spark, rows, null_safe):
    df = spark.createDataFrame(
        [(k, "x", q, s, n) for k, q, s, n in rows],
        "host_id string, city string, quarter_label string, host_is_superhost boolean, host_listings_count int",
    )
    got = scd2_history(df, ["host_id", "city"], ["host_is_superhost", "host_listings_count"], "quarter_label", null_safe)
    got = got.select("host_id", "city", "host_is_superhost", "host_listings_count", "effective_start_quarter", "effective_end_quarter", "is_current")
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force_history(rows, null_safe)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(["x", "y", None]), st.sampled_from([3, 1, None])), min_size=1, max_size=25))
def test_dedupe_equals_brute_force_minimum(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b int")
    got = sorted(map(tuple, dedupe(df, ["k"]).collect()), key=repr)
    want = []
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        want.append(min(group, key=lambda r: ((r[1] is None, r[1] or ""), (r[2] is None, r[2] or 0))))
    assert got == sorted(want, key=repr)


def test_silver_ignores_input_order(spark, sf001):
    from quartermart.plans import inputs, silver

    raw = inputs.raw(spark, sf001, inputs.LISTINGS)
    a = sorted(map(tuple, silver.clean_listings(raw).collect()), key=repr)
    b = sorted(map(tuple, silver.clean_listings(raw.repartition(13).orderBy(F.rand(11))).collect()), key=repr)
    assert a == b


def test_lookup_keeps_rows_and_shares_sum_to_one(spark, sf001):
    assert jobs.build_fact_listing_snapshot(spark, sf001).count() == jobs.clean_listings(spark, sf001).count()
    sums = jobs.room_type_mix_by_city(spark, sf001).groupBy("city", "quarter_label").agg(F.sum("pct_of_city_listings").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums.collect())


def test_one_current_version_per_key(spark, sf001):
    for dim, keys in ((jobs.build_dim_host_history(spark, sf001), ["host_id", "city"]), (jobs.build_dim_listing_history(spark, sf001), ["listing_id", "city"])):
        bad = dim.groupBy(*keys).agg(F.count_if("is_current").alias("n")).where("n != 1")
        assert bad.count() == 0


def test_day_status_equals_the_fact_projection(spark, sf001):
    from quartermart.plans import inputs, silver

    raw = inputs.raw(spark, sf001, inputs.CALENDAR)
    cols = ["listing_id", "date_key", "available", "has_valid_availability", "city", "quarter_label"]
    fact = jobs.build_fact_calendar_availability(spark, sf001).select(*cols)
    status = silver.calendar_day_status(raw).select(*cols)
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(map(tuple, status.collect()), key=repr)


def test_date_bounds_from_raw_dates_equal_silver_bounds(spark, sf001):
    from quartermart.plans import gold, inputs, silver

    raw = inputs.raw(spark, sf001, inputs.CALENDAR)
    assert gold.calendar_date_bounds(silver.calendar_dates(raw)).collect() == gold.calendar_date_bounds(silver.clean_calendar(raw)).collect()

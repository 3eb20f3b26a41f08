"""Operators on small made-up frames: dedupe, ranks with ties, shares, questions, layout."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quartermart.operators.dedupe import dedupe
from quartermart.operators.relational import share_of_group, top_k_with_ties
from quartermart.plans import quality, questions


def test_dedupe_keeps_first_by_remaining_columns_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", None, 2), ("k", "a", 9), ("k", "a", 1), ("j", None, None), ("j", None, 3), (None, "x", 1), (None, "y", 0)],
        "key string, a string, b int",
    )
    got = {r["key"]: (r["a"], r["b"]) for r in dedupe(df, ["key"]).collect()}
    assert got == {"k": ("a", 1), "j": (None, 3), None: ("x", 1)}


def test_dedupe_ignores_order_and_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 97).alias("k"), (F.col("id") * 7 % 13).alias("v"), F.col("id"))
    a = sorted(map(tuple, dedupe(df, ["k"]).collect()))
    b = sorted(map(tuple, dedupe(df.repartition(11).orderBy(F.rand(3)), ["k"]).collect()))
    assert a == b


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("c", "a", 5), ("c", "b", 3), ("c", "d", 3), ("c", "e", 1)], "p string, n string, cnt int")
    got = sorted((r["n"], r["rnk"]) for r in top_k_with_ties(df, ["p"], "cnt", 2).collect())
    assert got == [("a", 1), ("b", 2), ("d", 2)]


def test_shares_sum_to_one(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 2)], "p string, n long")
    sums = share_of_group(df, ["p"], "n", "s").groupBy("p").agg(F.sum("s").alias("t")).collect()
    assert all(abs(r["t"] - 1.0) < 1e-12 for r in sums)


def test_avg_price_conditional_averages(spark):
    fact = spark.createDataFrame(
        [("1", 7, "Entire place", 100.0), ("2", 7, "Entire place", 200.0), ("3", 7, "Shared room", 30.0), ("4", 7, "Private room", None)],
        "listing_id string, neighbourhood_key long, room_type string, price double",
    ).withColumn("city", F.lit("c")).withColumn("quarter_label", F.lit("q"))
    dim = spark.createDataFrame([(7, "N")], "neighbourhood_key long, neighbourhood_name string")
    r = questions.avg_price_by_neighbourhood(fact, dim).first()
    assert (r["listing_count"], r["avg_price"], r["avg_price_entire_place"], r["avg_price_private_room"]) == (3, 110.0, 150.0, None)


def test_occupancy_counts_unavailable_as_booked(spark):
    cal = spark.createDataFrame([(False, True), (False, True), (True, True), (None, False)], "available boolean, has_valid_availability boolean")
    cal = cal.withColumn("city", F.lit("c")).withColumn("quarter_label", F.lit("q"))
    r = questions.occupancy_rate_by_city(cal).first()
    assert (r["total_listing_days"], r["booked_days"]) == (3, 2) and abs(r["occupancy_rate"] - 2 / 3) < 1e-12


def test_superhost_share_counts_null_status(spark):
    fact = spark.createDataFrame([(True,), (True,), (False,), (None,)], "host_is_superhost boolean")
    fact = fact.select("*", F.lit("c").alias("city"), F.lit("q").alias("quarter_label"), F.lit(None).cast("double").alias("price"),
                       F.lit(None).cast("double").alias("review_scores_rating"))
    r = questions.city_comparison_summary(fact).first()
    assert (r["superhost_count"], r["superhost_pct"]) == (2, 0.5)


def test_questions_over_a_stored_mart_equal_the_lazy_mart(spark, sf001, tmp_path):
    from quartermart.plans import quality, questions
    from quartermart.plans.mart import Mart, RawSnapshots, StoredMart, write_mart

    lazy = Mart(RawSnapshots.from_folder(spark, sf001))
    out = str(tmp_path / "mart")
    write_mart(lazy, out)
    stored = StoredMart(spark, out, lazy.raw.manifest)
    for q in (
        lambda m: questions.avg_price_by_neighbourhood(m.fact_listing_snapshot, m.dim_neighbourhood),
        lambda m: questions.weekend_occupancy(m.calendar_day_status),
        lambda m: questions.listing_churn_by_quarter(m.silver_listings),
    ):
        a, b = q(lazy), q(stored)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(*a.columns).collect()), key=repr)


def test_neighbourhood_dimension_prefers_the_greatest_group_and_exact_names(spark):
    from datetime import date

    from quartermart.plans import gold

    # Made-up neighbourhood lists: one name with NULL, 'a' and 'b' groups, one with a trailing blank,
    # and a city the manifest does not expect.
    lists = spark.createDataFrame(
        [("a", "Old Town", "c1"), (None, "Old Town", "c1"), ("b", "Old Town", "c1"), ("a", "Old Town ", "c1"),
         (None, "Quay", "c1"), ("z", "Old Town", "c9")],
        "neighbourhood_group string, neighbourhood string, _source_city string",
    )
    manifest = spark.createDataFrame([("c1", "2025-Q1", date(2025, 3, 1), ["listings"])], "city string, quarter_label string, scrape_date date, datasets array<string>")
    got = {(r["neighbourhood_name"], r["city"]): r["neighbourhood_group"] for r in gold.dim_neighbourhood(lists, manifest).collect()}
    assert got == {("Old Town", "c1"): "b", ("Old Town ", "c1"): "a", ("Quay", "c1"): None}


def test_current_listing_comes_from_its_own_latest_snapshot(spark):
    from quartermart.plans import gold

    rows = [("l1", "h1", "N", "Entire place", 2, 1, "c", q) for q in ("2024-Q3", "2025-Q1")] + [("l2", "h2", "M", None, None, None, "c", "2024-Q3")]
    silver = spark.createDataFrame(
        rows, "listing_id string, host_id string, neighbourhood string, room_type string, accommodates int, bedrooms int, city string, quarter_label string"
    )
    got = {r["listing_id"]: r["quarter_label"] for r in gold.dim_listing_current(silver).collect()}
    assert got == {"l1": "2025-Q1", "l2": "2024-Q3"}


def test_values_lost_in_cleaning_lists_only_unreadable_texts(spark):
    # prices and dates made up for the test, some of them unreadable on purpose
    listings = spark.createDataFrame(
        [("$1,200.00", "x", "A", "1"), ("ask", "2", "A", "1"), ("ask", " ", "A", "2"), ("ASK", None, "A", "2"), (None, "", None, None), ("ask", "3", None, None)],
        "price string, bedrooms string, _source_city string, _source_quarter string",
    )
    calendar = spark.createDataFrame([("2025-02-30", "t", "A", "1"), ("2025-02-28", "yes", "A", "1"), ("2025-02-30", "f", "A", "1")], "date string, available string, _source_city string, _source_quarter string")
    got = sorted(map(tuple, quality.values_lost_in_cleaning(listings, calendar).collect()))
    assert got == [
        ("calendar", "available", "yes", 1, 1),
        ("calendar", "date", "2025-02-30", 2, 1),
        ("listings", "bedrooms", "x", 1, 1),
        ("listings", "price", "ASK", 1, 1),
        ("listings", "price", "ask", 3, 3),
    ]

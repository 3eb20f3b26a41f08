"""Approximate queries against exact answers over the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quartermart import jobs


def test_quantiles_are_within_the_allowed_rank_error(spark, sf001):
    fact = jobs.build_fact_listing_snapshot(spark, sf001).where(F.col("price").isNotNull() & ~F.isnan("price"))
    groups = {}
    for r in fact.select("city", "quarter_label", "room_type", "price").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    got = jobs.approx_price_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r["city"], r["quarter_label"], r["room_type"])])
        n = len(prices)
        assert r["priced_listings"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r["price_p25"]), (0.5, r["price_p50"]), (0.75, r["price_p75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_distinct_hosts_within_five_percent(spark, sf001):
    fact = jobs.build_fact_listing_snapshot(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("city", "quarter_label").agg(F.count_distinct("host_id")).collect()}
    for r in jobs.approx_distinct_hosts(spark, sf001).collect():
        e = exact[(r["city"], r["quarter_label"])]
        assert abs(r["approx_hosts"] - e) <= 0.05 * e and r["approx_hosts"] <= r["listings"]


def test_price_outliers_match_brute_force_fences(spark, sf001):
    # Groups here are far below the sketch's accuracy, so its quartiles are exact ranks.
    fact = jobs.build_fact_listing_snapshot(spark, sf001).where(F.col("price").isNotNull() & ~F.isnan("price"))
    names = jobs.build_dim_neighbourhood(spark, sf001).select("neighbourhood_key", "neighbourhood_name")
    rows = fact.join(names, "neighbourhood_key").select(
        "listing_id", "city", "quarter_label", "neighbourhood_name", "room_type", "price"
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2], r[3], r[4]), []).append(r[5])
    fences = {}
    for key, prices in groups.items():
        prices = sorted(prices)
        n = len(prices)
        q1, q3 = prices[max(1, math.ceil(0.25 * n)) - 1], prices[max(1, math.ceil(0.75 * n)) - 1]
        fences[key] = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    expected = set()
    for r in rows:
        lo, hi = fences[(r[1], r[2], r[3], r[4])]
        if r[5] < lo or r[5] > hi:
            expected.add((r[0], r[1], r[2], r[3], r[4], r[5], "low" if r[5] < lo else "high"))
    got = jobs.price_outliers(spark, sf001).collect()
    assert len(got) == len(expected)
    assert {(r["listing_id"], r["city"], r["quarter_label"], r["neighbourhood_name"], r["room_type"], r["price"],
             r["direction"]) for r in got} == expected
    assert expected

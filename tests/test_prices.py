"""Estimated prices: closer than a plain guess, and blind to the price they stand for."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from quartermart import jobs
from quartermart.plans import inputs, silver
from quartermart.plans.prices import estimate_prices


def known(price):
    return price is not None and 0 < price < math.inf


def test_estimates_beat_the_median_of_similar_listings(spark, sf001):
    types = {(r["listing_id"], r["city"], r["quarter_label"]): r["room_type"] for r in silver.clean_listings(inputs.raw(spark, sf001, inputs.LISTINGS)).collect()}
    rows = jobs.estimate_missing_prices(spark, sf001).collect()
    assert len(rows) == len(types) and all(known(r["estimated_price"]) for r in rows)
    groups = defaultdict(list)
    for r in rows:
        if known(r["price"]):
            groups[r["city"], r["quarter_label"], types[tuple(r)[:3]]].append(r)
    plain, model = [], []
    for group in groups.values():
        for i, r in enumerate(group):
            others = [x["price"] for j, x in enumerate(group) if j != i]
            if others:
                plain.append(abs(median(others) - r["price"]) / r["price"])
                model.append(abs(r["estimated_price"] - r["price"]) / r["price"])
    assert median(model) < 0.5 * median(plain)


def test_estimates_never_see_their_own_price(spark, sf001):
    raw = inputs.raw(spark, sf001, inputs.LISTINGS)
    estimates = lambda rows: {tuple(r)[:3]: r["estimated_price"] for r in estimate_prices(silver.clean_listings(rows)).collect()}
    before = estimates(raw)
    for listing, city, label in sorted(before)[:: len(before) // 3]:
        own = (F.col("id") == listing) & (F.col("_source_city") == city) & (F.col("_source_quarter") == label)
        for price in ("$9,999.00", "$1.00", None):
            changed = raw.withColumn("price", F.when(own, F.lit(price)).otherwise(F.col("price")))
            after = estimates(changed.union(changed.where(own)))
            assert after[listing, city, label] == before[listing, city, label]


def test_few_known_prices(spark):
    schema = "listing_id string, city string, quarter_label string, room_type string, accommodates int, neighbourhood string, price double"
    rows = [("a", "x", "q1", None, None, None, 80.0), ("b", "y", "q1", "r", 2, "n", None), ("c", "y", "q2", "r", 2, "n", math.inf), ("d", "y", "q2", "r", 2, "n", 0.0)]
    got = {r["listing_id"]: r["estimated_price"] for r in estimate_prices(spark.createDataFrame(rows, schema)).collect()}
    assert got["a"] is None and all(math.isclose(got[k], 80, rel_tol=1e-5) for k in "bcd")
    assert [r["estimated_price"] for r in estimate_prices(spark.createDataFrame(rows[1:], schema)).collect()] == [None] * 3
    assert not estimate_prices(spark.createDataFrame([], schema)).count()

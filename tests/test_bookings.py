"""Predicted bookings: better than a listing's own share, and blind to the snapshot they predict."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from quartermart import jobs
from quartermart.operators.groups import connected_groups
from quartermart.plans import inputs, silver


def test_predictions_beat_the_listings_own_share(spark, sf001):
    status = silver.calendar_day_status(inputs.raw(spark, sf001, inputs.CALENDAR))
    own = status.where("available is not null and date_key is not null").groupBy("listing_id", "city", F.col("quarter_label").alias("base_quarter_label"))
    plain = own.agg(F.avg((~F.col("available")).cast("double")).alias("plain"))
    rows = jobs.predict_bookings(spark, sf001)
    error = lambda c: F.avg((F.col(c) - F.col("booked").cast("double")) ** 2)
    found = rows.join(plain, ["listing_id", "city", "base_quarter_label"]).agg(F.count("*"), error("booking_probability"), error("plain"), F.min("booking_probability"), F.max("booking_probability")).first()
    assert found[0] == rows.count() > 0 and found[1] < found[2] and 0 <= found[3] <= found[4] <= 1


def test_groups_follow_any_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(200, k) for k in range(100, 200)] + [(300, 300), (411, 402), (402, 420)]
    members = defaultdict(set)
    for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect():
        members[r["leader"]].add(r["member"])
    assert members == {0: set(range(61)), 100: set(range(100, 201)), 402: {402, 411, 420}}

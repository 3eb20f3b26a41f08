"""Market questions over the star schema.

Every question is a grouped aggregation. Where a large fact meets another large table
the fact is aggregated to the join grain first, so the join moves one row per listing
snapshot or per day, not one per raw row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermart.operators.relational import lookup_key, share_of_group, top_k_with_ties
from quartermart.plans.gold import (
    CALENDAR_STAR_SQL,
    DIM_NEIGHBOURHOOD_SQL,
    FACT_CALENDAR_SQL,
    FACT_LISTING_SQL,
    LISTING_STAR_SQL,
    _with,
)
from quartermart.functions import parse_date, parse_money
from quartermart.plans.silver import CALENDAR_KEYS, CLEAN_CALENDAR_SQL, CLEAN_LISTINGS_SQL, SQL_DATE, SQL_DOUBLE, text

SNAPSHOT = ("city", "quarter_label")


def _n() -> Column:
    return F.count(F.lit(1))


def _with_names(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose key matches the neighbourhood dimension, with the name attached."""
    names = dim.select("neighbourhood_key", "neighbourhood_name")
    return fact.join(names, "neighbourhood_key", "inner")


def avg_price_by_neighbourhood(fact: DataFrame, dim: DataFrame) -> DataFrame:
    priced = _with_names(fact.where(F.col("price").isNotNull()), dim)
    return priced.groupBy("city", "neighbourhood_name", "quarter_label").agg(
        _n().alias("listing_count"),
        F.avg("price").alias("avg_price"),
        F.avg(F.when(F.col("room_type") == "Entire place", F.col("price"))).alias("avg_price_entire_place"),
        F.avg(F.when(F.col("room_type") == "Private room", F.col("price"))).alias("avg_price_private_room"),
    )


def price_change_by_neighbourhood(by_neighbourhood: DataFrame) -> DataFrame:
    """Each neighbourhood's average price against its previous snapshot's."""
    w = Window.partitionBy("city", "neighbourhood_name").orderBy("quarter_label")
    prev = by_neighbourhood.select(
        "city",
        "neighbourhood_name",
        "quarter_label",
        "avg_price",
        F.lag("quarter_label").over(w).alias("previous_quarter_label"),
        F.lag("avg_price").over(w).alias("previous_avg_price"),
    )
    p = F.col("previous_avg_price")
    change = F.when(p.isNotNull() & (p != 0), (F.col("avg_price") - p) * 100.0 / p)
    return prev.withColumn("change_pct", change)


def occupancy(rows: DataFrame, by: list[str]) -> DataFrame:
    """Listing-days, booked days (available false) and their ratio per group."""
    return (
        rows.groupBy(*by)
        .agg(_n().alias("total_listing_days"), F.count_if(~F.col("available")).alias("booked_days"))
        .withColumn("occupancy_rate", F.col("booked_days") / F.col("total_listing_days"))
    )


def _valid_days(calendar_fact: DataFrame) -> DataFrame:
    return calendar_fact.where(F.col("has_valid_availability"))


def occupancy_rate_by_city(calendar_fact: DataFrame) -> DataFrame:
    return occupancy(_valid_days(calendar_fact), list(SNAPSHOT))


def _daily_counts(calendar_fact: DataFrame) -> DataFrame:
    """Valid listing-days pre-aggregated per (city, label, date key) before any join."""
    return (
        _valid_days(calendar_fact)
        .groupBy(*SNAPSHOT, "date_key")
        .agg(_n().alias("total_listing_days"), F.count_if(~F.col("available")).alias("booked_days"))
    )


def _rollup_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    return (
        rows.groupBy(*by)
        .agg(
            F.sum("total_listing_days").cast("long").alias("total_listing_days"),
            F.sum("booked_days").cast("long").alias("booked_days"),
        )
        .withColumn("occupancy_rate", F.col("booked_days") / F.col("total_listing_days"))
    )


def _day() -> Column:
    """The day that an integer ``yyyyMMdd`` key stands for."""
    key = F.col("date_key")
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)


def _dated_counts(calendar_fact: DataFrame) -> DataFrame:
    """Daily counts with their ``date``; rows without a readable date are left out."""
    return _daily_counts(calendar_fact.where(F.col("date_key").isNotNull())).withColumn("date", _day())


def weekend_occupancy(calendar_fact: DataFrame) -> DataFrame:
    daily = _dated_counts(calendar_fact).withColumn("is_weekend", F.dayofweek("date").isin(1, 7))
    return _rollup_counts(daily, [*SNAPSHOT, "is_weekend"])


def monthly_occupancy(calendar_fact: DataFrame) -> DataFrame:
    daily = _dated_counts(calendar_fact).withColumns({"year": F.year("date"), "month": F.month("date")})
    return _rollup_counts(daily, [*SNAPSHOT, "year", "month"])


HORIZON_BUCKETS = ((0, 29, "000-029"), (30, 89, "030-089"), (90, 179, "090-179"), (180, 364, "180-364"))


def forward_occupancy(calendar_fact: DataFrame, manifest: DataFrame) -> DataFrame:
    """Booked share by how many days after the scrape a listing-day lies."""
    scrapes = manifest.select("city", "quarter_label", "scrape_date").distinct()
    daily = _dated_counts(calendar_fact).join(scrapes, list(SNAPSHOT), "inner")
    lead = F.datediff(F.col("date"), F.col("scrape_date"))
    bucket = None
    for lo, hi, name in HORIZON_BUCKETS:
        cond = (lead >= lo) & (lead <= hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    bucketed = daily.withColumn("horizon_bucket", bucket).where(F.col("horizon_bucket").isNotNull())
    return _rollup_counts(bucketed, [*SNAPSHOT, "horizon_bucket"])


def occupancy_by_neighbourhood(calendar_fact: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Booked share per neighbourhood: days are summed per listing snapshot before the join."""
    per_listing = (
        _valid_days(calendar_fact)
        .groupBy("listing_id", *SNAPSHOT)
        .agg(_n().alias("total_listing_days"), F.count_if(~F.col("available")).alias("booked_days"))
    )
    keyed = fact.select("listing_id", *SNAPSHOT, "neighbourhood_key").where(F.col("neighbourhood_key").isNotNull())
    named = _with_names(per_listing.join(keyed, ["listing_id", *SNAPSHOT], "inner"), dim)
    return _rollup_counts(named, [*SNAPSHOT, "neighbourhood_name"])


def room_type_mix_by_city(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy(*SNAPSHOT, "room_type").agg(_n().alias("listing_count"))
    return share_of_group(counts, list(SNAPSHOT), "listing_count", "pct_of_city_listings")


def room_type_mix_by_neighbourhood(fact: DataFrame, dim: DataFrame) -> DataFrame:
    counts = _with_names(fact, dim).groupBy(*SNAPSHOT, "neighbourhood_name", "room_type").agg(_n().alias("listing_count"))
    return share_of_group(counts, [*SNAPSHOT, "neighbourhood_name"], "listing_count", "pct_of_neighbourhood_listings")


def top_neighbourhoods_by_listing_count(fact: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    counts = _with_names(fact, dim).groupBy("city", "neighbourhood_name", "quarter_label").agg(_n().alias("listing_count"))
    top = top_k_with_ties(counts, list(SNAPSHOT), "listing_count", k)
    return top.select("city", "neighbourhood_name", "quarter_label", "listing_count", F.col("rnk").cast("int"))


def city_comparison_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(*SNAPSHOT)
        .agg(
            _n().alias("total_listings"),
            F.avg("price").alias("avg_price"),
            F.count_if(F.col("host_is_superhost")).alias("superhost_count"),
            F.avg("review_scores_rating").alias("avg_review_score"),
        )
        .select(
            *SNAPSHOT,
            "total_listings",
            "avg_price",
            "superhost_count",
            (F.col("superhost_count") / F.col("total_listings")).alias("superhost_pct"),
            "avg_review_score",
        )
    )


def host_concentration(fact: DataFrame) -> DataFrame:
    """Hosts, multi-listing hosts and the shares they hold, per city and snapshot."""
    per_host = fact.groupBy(*SNAPSHOT, "host_id").agg(_n().alias("n"))
    per_snapshot = per_host.groupBy(*SNAPSHOT).agg(
        F.sum("n").cast("long").alias("listings"),
        _n().alias("hosts"),
        F.count_if(F.col("n") >= 2).alias("multi_listing_hosts"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("_multi_rows"),
        F.max("n").alias("_top"),
    )
    return per_snapshot.select(
        *SNAPSHOT,
        "listings",
        "hosts",
        "multi_listing_hosts",
        (F.col("_multi_rows") / F.col("listings")).alias("multi_listing_share"),
        (F.col("_top") / F.col("listings")).alias("top_host_share"),
    )


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per snapshot and room type (rank error about n / accuracy)."""
    priced = fact.where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = priced.groupBy(*SNAPSHOT, "room_type").agg(
        _n().alias("priced_listings"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        *SNAPSHOT,
        "room_type",
        "priced_listings",
        F.col("_q")[0].alias("price_p25"),
        F.col("_q")[1].alias("price_p50"),
        F.col("_q")[2].alias("price_p75"),
    )


def price_outliers(fact: DataFrame, dim: DataFrame, whisker: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Listings priced outside their neighbourhood and room type's interquartile fences.

    Per snapshot, neighbourhood and room type, the first and third quartiles of price
    come from a mergeable quantile sketch (rank error about n / accuracy), combined
    map-side, so a crowded neighbourhood never gathers its prices in one task. A priced
    listing is an outlier when it lies more than ``whisker`` interquartile ranges below
    the first quartile ("low") or above the third ("high"). The fences hold one row per
    group, so joining them back is a small-side join that Spark broadcasts when its
    measured size allows.
    """
    group = [*SNAPSHOT, "neighbourhood_name", "room_type"]
    priced = _with_names(fact.where(F.col("price").isNotNull() & ~F.isnan("price")), dim).select(
        "listing_id", *group, "price"
    )
    quartiles = priced.groupBy(*group).agg(F.percentile_approx("price", [0.25, 0.75], accuracy).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    fences = quartiles.select(
        *group,
        q1.alias("price_q1"),
        q3.alias("price_q3"),
        (q1 - F.lit(whisker) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(whisker) * (q3 - q1)).alias("upper_fence"),
    )
    price = F.col("price")
    direction = F.when(price < F.col("lower_fence"), "low").when(price > F.col("upper_fence"), "high")
    return (
        priced.alias("p")
        .join(fences.alias("f"), [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in group], "inner")
        .select("p.listing_id", *[F.col(f"p.{c}").alias(c) for c in group], "p.price", "f.price_q1", "f.price_q3",
                "f.lower_fence", "f.upper_fence")
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
    )


def approx_distinct_hosts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact listings and an approximate distinct host count (HyperLogLog++) per snapshot."""
    agg = fact.groupBy(*SNAPSHOT).agg(_n().alias("listings"), F.approx_count_distinct("host_id", rsd).alias("_h"))
    return agg.select(*SNAPSHOT, "listings", F.least(F.col("_h"), F.col("listings")).cast("long").alias("approx_hosts"))


def listing_churn_by_quarter(silver_listings: DataFrame) -> DataFrame:
    """New, retained and vanished listings against each city's preceding snapshot label.

    One window per listing finds the label at which it was last seen before; everything
    after that is aggregated per city, label and last-seen label, whose size is bounded
    by the number of snapshots, not by the listings.
    """
    present = silver_listings.select("listing_id", *SNAPSHOT).distinct()
    kw = Window.partitionBy("listing_id", "city").orderBy("quarter_label")
    seen = present.withColumn("_last_seen", F.lag("quarter_label").over(kw))
    per = seen.groupBy(*SNAPSHOT, "_last_seen").agg(_n().alias("_n"))
    lw = Window.partitionBy("city").orderBy("quarter_label")
    snaps = (
        per.groupBy(*SNAPSHOT)
        .agg(F.sum("_n").cast("long").alias("listings"))
        .withColumn("previous_quarter_label", F.lag("quarter_label").over(lw))
        .withColumn("_prev_n", F.lag("listings").over(lw))
    )
    retained = (
        per.join(snaps.select(*SNAPSHOT, "previous_quarter_label"), list(SNAPSHOT))
        .where(F.col("_last_seen") == F.col("previous_quarter_label"))
        .groupBy(*SNAPSHOT)
        .agg(F.sum("_n").cast("long").alias("_kept"))
    )
    out = snaps.join(retained, list(SNAPSHOT), "left").withColumn("_kept", F.coalesce("_kept", F.lit(0)).cast("long"))
    return out.select(
        *SNAPSHOT,
        "previous_quarter_label",
        "listings",
        (F.col("listings") - F.col("_kept")).alias("new_listings"),
        F.col("_kept").alias("retained_listings"),
        (F.coalesce(F.col("_prev_n"), F.lit(0)) - F.col("_kept")).alias("vanished_listings"),
    )


def listing_lifespans(silver_listings: DataFrame, manifest: DataFrame) -> DataFrame:
    """First and last label per listing, labels present, labels the manifest expected between them."""
    spans = silver_listings.groupBy("listing_id", "city").agg(
        F.min("quarter_label").alias("first_quarter"),
        F.max("quarter_label").alias("last_quarter"),
        F.count_distinct("quarter_label").alias("snapshots_present"),
    )
    expected = manifest.select(F.col("city").alias("_mc"), F.col("quarter_label").alias("_mq")).distinct()
    cond = (spans["city"] == expected["_mc"]) & expected["_mq"].between(spans["first_quarter"], spans["last_quarter"])
    possible = spans.join(expected, cond, "left").groupBy("listing_id", "city", "first_quarter", "last_quarter", "snapshots_present").agg(
        F.count("_mq").alias("snapshots_possible")
    )
    return possible.select(
        "listing_id",
        "city",
        "first_quarter",
        "last_quarter",
        F.col("snapshots_present").cast("int"),
        F.col("snapshots_possible").cast("int"),
        (F.col("snapshots_present") < F.col("snapshots_possible")).alias("has_gap"),
    )


def unmatched_neighbourhoods(silver_listings: DataFrame, dim: DataFrame) -> DataFrame:
    """Listing neighbourhood spellings that match no published name of their city."""
    keyed = lookup_key(silver_listings, dim, {"neighbourhood": "neighbourhood_name", "city": "city"}, "neighbourhood_key")
    return keyed.where(F.col("neighbourhood_key").isNull()).groupBy(*SNAPSHOT, "neighbourhood").agg(
        _n().alias("listing_count")
    )


def orphan_calendar_listings(silver_calendar: DataFrame, silver_listings: DataFrame) -> DataFrame:
    """Calendar listing snapshots with no listing row in the same snapshot."""
    per = silver_calendar.groupBy("listing_id", *SNAPSHOT).agg(_n().alias("calendar_rows"))
    return per.join(silver_listings.select("listing_id", *SNAPSHOT), ["listing_id", *SNAPSHOT], "left_anti")


def occupancy_by_room_type(calendar_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Booked share of listing-days per room type, city and snapshot.

    Valid days are summed per listing snapshot before they meet the listing fact, whose
    room type labels them; days of listings without a listing row in that snapshot are
    left out and a NULL room type is its own group.
    """
    per_listing = (
        _valid_days(calendar_fact)
        .groupBy("listing_id", *SNAPSHOT)
        .agg(_n().alias("total_listing_days"), F.count_if(~F.col("available")).alias("booked_days"))
    )
    typed = per_listing.join(fact.select("listing_id", *SNAPSHOT, "room_type"), ["listing_id", *SNAPSHOT], "inner")
    return _rollup_counts(typed, [*SNAPSHOT, "room_type"])


def calendar_price_trend(raw_calendar: DataFrame) -> DataFrame:
    """Average nightly calendar price per city, snapshot and calendar month.

    Silver calendar drops prices (later snapshots no longer publish them), so this reads
    the raw rows of the snapshots that still carry one. A listing-day quoted more than
    once counts once, at its lowest quoted price; rows whose date or price does not parse
    (or whose price is NaN) are left out. Both steps are hash aggregates combined before
    their shuffle, so a listing with many copies of a day costs one row per map task.
    """
    days = raw_calendar.select(
        text(raw_calendar, "listing_id").alias("listing_id"),
        parse_date(text(raw_calendar, "date")).alias("date"),
        F.col("_source_city").alias("city"),
        F.col("_source_quarter").alias("quarter_label"),
        parse_money(text(raw_calendar, "price")).alias("price"),
    ).where(F.col("date").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    per_day = days.groupBy(*CALENDAR_KEYS).agg(F.min("price").alias("price"))
    return per_day.groupBy(*SNAPSHOT, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        _n().alias("priced_listing_days"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def listing_price_changes(silver_listings: DataFrame) -> DataFrame:
    """Listings whose nightly price differs from their previous priced snapshot.

    Per (listing, city), priced snapshots (price neither NULL nor NaN) are ordered by
    label; each one whose price differs from the one before gives a row with both prices
    and the percentage change (NULL when the earlier price is 0).
    """
    priced = silver_listings.where(F.col("price").isNotNull() & ~F.isnan("price")).select(
        "listing_id", *SNAPSHOT, "price"
    )
    w = Window.partitionBy("listing_id", "city").orderBy("quarter_label")
    prev = priced.select(
        "listing_id",
        *SNAPSHOT,
        F.lag("quarter_label").over(w).alias("previous_quarter_label"),
        F.lag("price").over(w).alias("previous_price"),
        "price",
    )
    p = F.col("previous_price")
    return prev.where(p.isNotNull() & (p != F.col("price"))).withColumn(
        "change_pct", F.when(p != 0, (F.col("price") - p) * 100.0 / p)
    )


# Reference SQL (DuckDB) for the questions, over the raw tables as views of the same names.

_OCC = "count(*) AS total_listing_days, count(*) FILTER (WHERE NOT available) AS booked_days, " \
       "count(*) FILTER (WHERE NOT available) / count(*) AS occupancy_rate"

OCCUPANCY_RATE_BY_CITY_SQL = _with(CLEAN_CALENDAR_SQL, FACT_CALENDAR_SQL) + f"""
SELECT city, quarter_label, {_OCC} FROM fact_calendar_availability WHERE has_valid_availability GROUP BY city, quarter_label"""

WEEKEND_OCCUPANCY_SQL = CALENDAR_STAR_SQL + f"""
SELECT c.city, c.quarter_label, d.is_weekend, {_OCC}
FROM fact_calendar_availability c JOIN dim_date d ON c.date_key = d.date_key
WHERE c.has_valid_availability GROUP BY c.city, c.quarter_label, d.is_weekend"""

MONTHLY_OCCUPANCY_SQL = CALENDAR_STAR_SQL + f"""
SELECT c.city, c.quarter_label, d.year, d.month, {_OCC}
FROM fact_calendar_availability c JOIN dim_date d ON c.date_key = d.date_key
WHERE c.has_valid_availability GROUP BY c.city, c.quarter_label, d.year, d.month"""

FORWARD_OCCUPANCY_SQL = CALENDAR_STAR_SQL + f"""
SELECT city, quarter_label, horizon_bucket, {_OCC} FROM (
  SELECT c.city, c.quarter_label, c.available,
    CASE WHEN date_diff('day', m.scrape_date, d."date") BETWEEN 0 AND 29 THEN '000-029'
         WHEN date_diff('day', m.scrape_date, d."date") BETWEEN 30 AND 89 THEN '030-089'
         WHEN date_diff('day', m.scrape_date, d."date") BETWEEN 90 AND 179 THEN '090-179'
         WHEN date_diff('day', m.scrape_date, d."date") BETWEEN 180 AND 364 THEN '180-364' END AS horizon_bucket
  FROM fact_calendar_availability c
  JOIN dim_date d ON c.date_key = d.date_key
  JOIN (SELECT DISTINCT city, quarter_label, scrape_date FROM snapshot_manifest) m
    ON c.city = m.city AND c.quarter_label = m.quarter_label
  WHERE c.has_valid_availability) x
WHERE horizon_bucket IS NOT NULL
GROUP BY city, quarter_label, horizon_bucket"""

OCCUPANCY_BY_NEIGHBOURHOOD_SQL = _with(
    CLEAN_LISTINGS_SQL, DIM_NEIGHBOURHOOD_SQL, FACT_LISTING_SQL, CLEAN_CALENDAR_SQL, FACT_CALENDAR_SQL
) + f"""
SELECT c.city, c.quarter_label, n.neighbourhood_name, {_OCC}
FROM fact_calendar_availability c
JOIN fact_listing_snapshot f ON c.listing_id = f.listing_id AND c.city = f.city AND c.quarter_label = f.quarter_label
JOIN dim_neighbourhood n ON f.neighbourhood_key = n.neighbourhood_key
WHERE c.has_valid_availability
GROUP BY c.city, c.quarter_label, n.neighbourhood_name"""

ROOM_TYPE_MIX_BY_CITY_SQL = LISTING_STAR_SQL + """
SELECT city, quarter_label, room_type, count(*) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, quarter_label) AS pct_of_city_listings
FROM fact_listing_snapshot GROUP BY city, quarter_label, room_type"""

ROOM_TYPE_MIX_BY_NEIGHBOURHOOD_SQL = LISTING_STAR_SQL + """
SELECT f.city, f.quarter_label, n.neighbourhood_name, f.room_type, count(*) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY f.city, f.quarter_label, n.neighbourhood_name) AS pct_of_neighbourhood_listings
FROM fact_listing_snapshot f JOIN dim_neighbourhood n ON f.neighbourhood_key = n.neighbourhood_key
GROUP BY f.city, f.quarter_label, n.neighbourhood_name, f.room_type"""

CITY_COMPARISON_SUMMARY_SQL = LISTING_STAR_SQL + """
SELECT city, quarter_label, count(*) AS total_listings, avg(price) AS avg_price,
       count(*) FILTER (WHERE host_is_superhost) AS superhost_count,
       count(*) FILTER (WHERE host_is_superhost) / count(*) AS superhost_pct,
       avg(review_scores_rating) AS avg_review_score
FROM fact_listing_snapshot GROUP BY city, quarter_label"""

HOST_CONCENTRATION_SQL = LISTING_STAR_SQL + """
SELECT city, quarter_label, CAST(sum(n) AS BIGINT) AS listings, count(*) AS hosts,
       count(*) FILTER (WHERE n >= 2) AS multi_listing_hosts,
       COALESCE(sum(n) FILTER (WHERE n >= 2), 0) / sum(n) AS multi_listing_share,
       max(n) / sum(n) AS top_host_share
FROM (SELECT city, quarter_label, host_id, count(*) AS n FROM fact_listing_snapshot GROUP BY ALL) h
GROUP BY city, quarter_label"""

LISTING_CHURN_BY_QUARTER_SQL = _with(CLEAN_LISTINGS_SQL) + """,
present AS (SELECT DISTINCT listing_id, city, quarter_label FROM clean_listings),
labels AS (SELECT city, quarter_label, lag(quarter_label) OVER (PARTITION BY city ORDER BY quarter_label) AS previous_quarter_label
           FROM (SELECT DISTINCT city, quarter_label FROM present) x),
sizes AS (SELECT city, quarter_label, count(*) AS listings FROM present GROUP BY ALL),
retained AS (SELECT l.city, l.quarter_label, count(*) AS retained_listings
             FROM labels l JOIN present a ON a.city = l.city AND a.quarter_label = l.quarter_label
             JOIN present b ON b.city = l.city AND b.quarter_label = l.previous_quarter_label AND b.listing_id = a.listing_id
             GROUP BY ALL)
SELECT l.city, l.quarter_label, l.previous_quarter_label, s.listings,
       s.listings - COALESCE(r.retained_listings, 0) AS new_listings,
       COALESCE(r.retained_listings, 0) AS retained_listings,
       COALESCE(p.listings, 0) - COALESCE(r.retained_listings, 0) AS vanished_listings
FROM labels l JOIN sizes s ON s.city = l.city AND s.quarter_label = l.quarter_label
LEFT JOIN sizes p ON p.city = l.city AND p.quarter_label = l.previous_quarter_label
LEFT JOIN retained r ON r.city = l.city AND r.quarter_label = l.quarter_label"""

LISTING_LIFESPANS_SQL = _with(CLEAN_LISTINGS_SQL) + """
SELECT s.listing_id, s.city, s.first_quarter, s.last_quarter, s.snapshots_present,
       CAST((SELECT count(*) FROM (SELECT DISTINCT city, quarter_label FROM snapshot_manifest) m
             WHERE m.city = s.city AND m.quarter_label BETWEEN s.first_quarter AND s.last_quarter) AS INTEGER) AS snapshots_possible,
       s.snapshots_present < (SELECT count(*) FROM (SELECT DISTINCT city, quarter_label FROM snapshot_manifest) m
             WHERE m.city = s.city AND m.quarter_label BETWEEN s.first_quarter AND s.last_quarter) AS has_gap
FROM (SELECT listing_id, city, min(quarter_label) AS first_quarter, max(quarter_label) AS last_quarter,
             CAST(count(DISTINCT quarter_label) AS INTEGER) AS snapshots_present
      FROM clean_listings GROUP BY listing_id, city) s"""

UNMATCHED_NEIGHBOURHOODS_SQL = _with(CLEAN_LISTINGS_SQL, DIM_NEIGHBOURHOOD_SQL) + """
SELECT l.city, l.quarter_label, l.neighbourhood, count(*) AS listing_count
FROM clean_listings l LEFT JOIN dim_neighbourhood d ON l.neighbourhood = d.neighbourhood_name AND l.city = d.city
WHERE d.neighbourhood_key IS NULL
GROUP BY l.city, l.quarter_label, l.neighbourhood"""

ORPHAN_CALENDAR_LISTINGS_SQL = _with(CLEAN_LISTINGS_SQL, CLEAN_CALENDAR_SQL) + """
SELECT c.listing_id, c.city, c.quarter_label, count(*) AS calendar_rows
FROM clean_calendar c
WHERE NOT EXISTS (SELECT 1 FROM clean_listings l
                  WHERE l.listing_id = c.listing_id AND l.city = c.city AND l.quarter_label = c.quarter_label)
GROUP BY c.listing_id, c.city, c.quarter_label"""

OCCUPANCY_BY_ROOM_TYPE_SQL = _with(
    CLEAN_LISTINGS_SQL, DIM_NEIGHBOURHOOD_SQL, FACT_LISTING_SQL, CLEAN_CALENDAR_SQL, FACT_CALENDAR_SQL
) + f"""
SELECT c.city, c.quarter_label, f.room_type, {_OCC}
FROM fact_calendar_availability c
JOIN fact_listing_snapshot f ON c.listing_id = f.listing_id AND c.city = f.city AND c.quarter_label = f.quarter_label
WHERE c.has_valid_availability
GROUP BY c.city, c.quarter_label, f.room_type"""

CALENDAR_PRICE_TREND_SQL = f"""
SELECT city, quarter_label, year("date") AS year, month("date") AS month, count(*) AS priced_listing_days,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (
  SELECT listing_id, "date", city, quarter_label, min(price) AS price FROM (
    SELECT listing_id, {SQL_DATE.format(c='"date"')} AS "date", _source_city AS city, _source_quarter AS quarter_label,
           {SQL_DOUBLE.format(c="regexp_replace(price, '[$,]', '', 'g')")} AS price
    FROM calendar_snapshots) r
  WHERE "date" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY listing_id, "date", city, quarter_label) d
GROUP BY city, quarter_label, year("date"), month("date")"""

LISTING_PRICE_CHANGES_SQL = _with(CLEAN_LISTINGS_SQL) + """
SELECT * FROM (
  SELECT listing_id, city, quarter_label,
         lag(quarter_label) OVER w AS previous_quarter_label, lag(price) OVER w AS previous_price, price,
         CASE WHEN lag(price) OVER w <> 0 THEN (price - lag(price) OVER w) * 100.0 / lag(price) OVER w END AS change_pct
  FROM clean_listings WHERE price IS NOT NULL AND NOT isnan(price)
  WINDOW w AS (PARTITION BY listing_id, city ORDER BY quarter_label)) x
WHERE previous_price IS NOT NULL AND previous_price <> price"""

"""Gold layer: the star schema over silver listings and calendar.

* ``dim_neighbourhood`` - one row per published neighbourhood name and city, keyed by a
  hash of the natural key, so the key never depends on partitioning.
* ``fact_listing_snapshot`` - every silver listing with its neighbourhood key.
* ``fact_calendar_availability`` - every silver calendar row keyed by ``yyyyMMdd``.
* ``dim_date`` - every day between the calendar bounds.
* ``dim_listing_current`` / ``dim_host_current`` - the latest known row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.functions import surrogate_key
from quartermart.operators.calendar import date_dimension, date_key
from quartermart.operators.dedupe import first_by
from quartermart.operators.profile import date_bounds
from quartermart.operators.relational import lookup_key
from quartermart.plans.silver import CLEAN_CALENDAR_SQL, CLEAN_LISTINGS_SQL

FACT_LISTING_COLUMNS = (
    "listing_id",
    "host_id",
    "neighbourhood_key",
    "room_type",
    "accommodates",
    "bedrooms",
    "price",
    "number_of_reviews",
    "has_reviews",
    "review_scores_rating",
    "host_is_superhost",
    "host_listings_count",
    "city",
    "quarter_label",
)

FACT_CALENDAR_COLUMNS = (
    "listing_id",
    "date_key",
    "available",
    "has_valid_availability",
    "minimum_nights",
    "maximum_nights",
    "has_nights_anomaly",
    "city",
    "quarter_label",
)


def expected_cities(manifest: DataFrame) -> DataFrame:
    return manifest.select("city").distinct()


def dim_neighbourhood(neighbourhoods: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per (name, city) of the lists of expected cities.

    Names compare exactly. The group is the greatest non-NULL group among the name's rows
    (code-point order). The key is the hash of ``city|name``.
    """
    rows = neighbourhoods.join(
        expected_cities(manifest).withColumnRenamed("city", "_source_city"), "_source_city", "left_semi"
    )
    dim = rows.groupBy(F.col("neighbourhood").alias("neighbourhood_name"), F.col("_source_city").alias("city")).agg(
        F.max("neighbourhood_group").alias("neighbourhood_group")
    )
    return dim.select(
        "neighbourhood_name",
        "neighbourhood_group",
        "city",
        surrogate_key("city", "neighbourhood_name").alias("neighbourhood_key"),
    )


def fact_listing_snapshot(silver_listings: DataFrame, dim: DataFrame) -> DataFrame:
    """Each silver listing with the key of the neighbourhood named exactly as in the listing."""
    keyed = lookup_key(
        silver_listings, dim, {"neighbourhood": "neighbourhood_name", "city": "city"}, "neighbourhood_key"
    )
    return keyed.select(*FACT_LISTING_COLUMNS)


def fact_calendar_availability(silver_calendar: DataFrame) -> DataFrame:
    """Each silver calendar row, its date replaced by an integer ``yyyyMMdd`` key."""
    return silver_calendar.withColumn("date_key", date_key("date")).select(*FACT_CALENDAR_COLUMNS)


def calendar_date_bounds(silver_calendar: DataFrame) -> DataFrame:
    return date_bounds(silver_calendar, "date")


def dim_date(silver_calendar: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest calendar day; empty when no date parses."""
    return date_dimension(calendar_date_bounds(silver_calendar))


def latest_listing_rows(silver_listings: DataFrame) -> DataFrame:
    """Each listing's row from its own greatest snapshot label.

    Silver listings are unique per listing, city and label, so the greatest label picks
    one row; a grouped ``max`` over a struct led by the label does it with map-side
    combining.
    """
    others = [c for c in silver_listings.columns if c not in ("listing_id", "city", "quarter_label")]
    best = silver_listings.groupBy("listing_id", "city").agg(
        F.max(F.struct("quarter_label", *others)).alias("_b")
    )
    return best.select("listing_id", "city", "_b.*")


def dim_listing_current(silver_listings: DataFrame) -> DataFrame:
    latest = latest_listing_rows(silver_listings)
    return latest.select(
        "listing_id",
        "host_id",
        "neighbourhood",
        "room_type",
        "accommodates",
        "bedrooms",
        "city",
        "quarter_label",
        F.lit(True).alias("is_current"),
    )


def dim_host_current(silver_listings: DataFrame) -> DataFrame:
    """Per (host, city), the host columns of the host's latest listing row.

    Among the latest rows of the host's listings: greatest label first, then host start
    date, superhost flag and listing count ascending with NULLs last. The per-key limit
    runs before the shuffle, so a host holding a large share of listings costs one row
    per map task.
    """
    latest = latest_listing_rows(silver_listings).select(
        "host_id", "host_since_date", "host_is_superhost", "host_listings_count", "city", "quarter_label"
    )
    chosen = first_by(
        latest,
        ["host_id", "city"],
        [
            F.col("quarter_label").desc_nulls_last(),
            F.col("host_since_date").asc_nulls_last(),
            F.col("host_is_superhost").asc_nulls_last(),
            F.col("host_listings_count").asc_nulls_last(),
        ],
    )
    return chosen.select(
        "host_id",
        "host_since_date",
        "host_is_superhost",
        "host_listings_count",
        "city",
        "quarter_label",
        F.lit(True).alias("is_current"),
    )


# Reference SQL (DuckDB) for the gold layer, built on the silver CTEs.
DIM_NEIGHBOURHOOD_SQL = """
dim_neighbourhood AS (
  SELECT neighbourhood AS neighbourhood_name, max(neighbourhood_group) AS neighbourhood_group,
         _source_city AS city,
         ('0x' || substr(md5(_source_city || '|' || neighbourhood), 1, 15))::BIGINT AS neighbourhood_key
  FROM neighbourhood_lists
  WHERE _source_city IN (SELECT city FROM snapshot_manifest)
  GROUP BY neighbourhood, _source_city)"""

FACT_LISTING_SQL = """
fact_listing_snapshot AS (
  SELECT l.listing_id, l.host_id, d.neighbourhood_key, l.room_type, l.accommodates, l.bedrooms, l.price,
         l.number_of_reviews, l.has_reviews, l.review_scores_rating, l.host_is_superhost,
         l.host_listings_count, l.city, l.quarter_label
  FROM clean_listings l
  LEFT JOIN dim_neighbourhood d ON l.neighbourhood = d.neighbourhood_name AND l.city = d.city)"""

FACT_CALENDAR_SQL = """
fact_calendar_availability AS (
  SELECT listing_id, CAST(year("date") * 10000 + month("date") * 100 + day("date") AS INTEGER) AS date_key,
         available, has_valid_availability, minimum_nights, maximum_nights, has_nights_anomaly, city, quarter_label
  FROM clean_calendar)"""

DIM_DATE_SQL = """
dim_date AS (
  SELECT CAST(d AS DATE) AS "date",
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT unnest(generate_series(min("date"), max("date"), INTERVAL 1 DAY)) AS d
        FROM clean_calendar HAVING min("date") IS NOT NULL) g)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


LISTING_STAR_SQL = _with(CLEAN_LISTINGS_SQL, DIM_NEIGHBOURHOOD_SQL, FACT_LISTING_SQL)
CALENDAR_STAR_SQL = _with(CLEAN_CALENDAR_SQL, FACT_CALENDAR_SQL, DIM_DATE_SQL)

DIM_NEIGHBOURHOOD_QUERY_SQL = _with(DIM_NEIGHBOURHOOD_SQL) + " SELECT * FROM dim_neighbourhood"
FACT_LISTING_QUERY_SQL = LISTING_STAR_SQL + " SELECT * FROM fact_listing_snapshot"
FACT_CALENDAR_QUERY_SQL = _with(CLEAN_CALENDAR_SQL, FACT_CALENDAR_SQL) + " SELECT * FROM fact_calendar_availability"
DIM_DATE_QUERY_SQL = _with(CLEAN_CALENDAR_SQL, DIM_DATE_SQL) + " SELECT * FROM dim_date"
DATE_BOUNDS_QUERY_SQL = _with(CLEAN_CALENDAR_SQL) + ' SELECT min("date") AS min_date, max("date") AS max_date FROM clean_calendar'
LATEST_LISTING_SQL = """
latest_listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, city ORDER BY quarter_label DESC) AS rn FROM clean_listings) x
  WHERE rn = 1)"""
DIM_LISTING_CURRENT_QUERY_SQL = _with(CLEAN_LISTINGS_SQL, LATEST_LISTING_SQL) + """
SELECT listing_id, host_id, neighbourhood, room_type, accommodates, bedrooms, city, quarter_label, TRUE AS is_current
FROM latest_listing"""
DIM_HOST_CURRENT_QUERY_SQL = _with(CLEAN_LISTINGS_SQL, LATEST_LISTING_SQL) + """
SELECT host_id, host_since_date, host_is_superhost, host_listings_count, city, quarter_label, TRUE AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY host_id, city ORDER BY quarter_label DESC NULLS LAST,
        host_since_date NULLS LAST, host_is_superhost NULLS LAST, host_listings_count NULLS LAST) AS rn
      FROM latest_listing) x
WHERE rn = 1"""

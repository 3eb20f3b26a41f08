"""Silver layer: typed, flagged and deduplicated listings and calendar.

Cleaning never drops a row for a bad value: a failed parse is NULL. Duplicates of a key
are resolved by a total order (the remaining columns in output order, ascending, NULLs
last), so the same input always gives the same silver table whatever its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.functions import (
    flag_inverted_range,
    flag_parsed,
    flag_positive,
    normalize_category,
    parse_date,
    parse_double,
    parse_flag,
    parse_int,
    parse_money,
)
from quartermart.operators.calendar import date_key
from quartermart.operators.dedupe import dedupe, first_per_day

SILVER_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("host_id", T.StringType()),
        T.StructField("host_since_date", T.DateType()),
        T.StructField("host_is_superhost", T.BooleanType()),
        T.StructField("host_listings_count", T.IntegerType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("bathrooms_text", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("has_reviews", T.BooleanType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("quarter_label", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

SILVER_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("has_valid_availability", T.BooleanType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("maximum_nights", T.IntegerType()),
        T.StructField("has_nights_anomaly", T.BooleanType()),
        T.StructField("city", T.StringType()),
        T.StructField("quarter_label", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

LISTING_KEYS = ("listing_id", "city", "quarter_label")
CALENDAR_KEYS = ("listing_id", "date", "city", "quarter_label")


def text(df: DataFrame, name: str) -> Column:
    """A raw column, or NULL text when the snapshot's file lacked it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def typed_listings(raw: DataFrame) -> DataFrame:
    """Row-by-row typing of raw listing rows, before deduplication."""
    reviews = parse_int(text(raw, "number_of_reviews"))
    return raw.select(
        text(raw, "id").alias("listing_id"),
        text(raw, "host_id").alias("host_id"),
        parse_date(text(raw, "host_since")).alias("host_since_date"),
        parse_flag(text(raw, "host_is_superhost")).alias("host_is_superhost"),
        parse_int(text(raw, "host_listings_count")).alias("host_listings_count"),
        text(raw, "neighbourhood_cleansed").alias("neighbourhood"),
        normalize_category(text(raw, "room_type")).alias("room_type"),
        parse_int(text(raw, "accommodates")).alias("accommodates"),
        parse_int(text(raw, "bedrooms")).alias("bedrooms"),
        text(raw, "bathrooms_text").alias("bathrooms_text"),
        parse_money(text(raw, "price")).alias("price"),
        reviews.alias("number_of_reviews"),
        flag_positive(reviews).alias("has_reviews"),
        parse_double(text(raw, "review_scores_rating")).alias("review_scores_rating"),
        F.col("_source_city").alias("city"),
        F.col("_source_quarter").alias("quarter_label"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Silver listings: one row per (listing_id, city, quarter_label).

    Rows are partitioned by listing and city, which the listing history, the latest
    listing row, churn and lifespans all group by, so those steps reuse the partitioning.
    A listing holds one row per snapshot and few copies, so no listing is a hot key.
    """
    return dedupe(typed_listings(raw), LISTING_KEYS, cluster_by=("listing_id", "city"))


def typed_calendar(raw: DataFrame) -> DataFrame:
    """Row-by-row typing and flagging of raw calendar rows, before deduplication."""
    available = parse_flag(text(raw, "available"))
    lo = parse_int(text(raw, "minimum_nights"))
    hi = parse_int(text(raw, "maximum_nights"))
    return raw.select(
        text(raw, "listing_id").alias("listing_id"),
        parse_date(text(raw, "date")).alias("date"),
        available.alias("available"),
        flag_parsed(available).alias("has_valid_availability"),
        lo.alias("minimum_nights"),
        hi.alias("maximum_nights"),
        flag_inverted_range(lo, hi).alias("has_nights_anomaly"),
        F.col("_source_city").alias("city"),
        F.col("_source_quarter").alias("quarter_label"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
    )


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Silver calendar: one row per (listing_id, parsed date, city, quarter_label).

    Unparseable dates are NULL and collapse to one row per listing and snapshot. Among
    duplicates the first by the remaining columns wins, so a day with any booked row is
    booked. Duplicates are combined before the shuffle, so a listing reporting many rows
    per day costs no more shuffle than one with a single row. Rows are partitioned by listing and
    city, like the silver listings.
    """
    return first_per_day(typed_calendar(raw), "date", LISTING_KEYS, cluster_by=("listing_id", "city"))



def calendar_dates(raw: DataFrame) -> DataFrame:
    """The parsed date of every raw calendar row (NULL when unparseable).

    Silver calendar keeps every parsed date, so its earliest and latest dates are those of
    this column: a plain min/max, with no deduplication needed.
    """
    return raw.select(parse_date(text(raw, "date")).alias("date"))

def calendar_day_status(raw: DataFrame) -> DataFrame:
    """Availability of each silver calendar day, without the other calendar columns.

    Equal to the ``listing_id, date_key, available, has_valid_availability, city,
    quarter_label`` projection of the calendar fact. Under the silver rule a day's kept
    row is the first by availability (booked, then free, then unparsed), so the other
    columns need not be read to find it. Rows are partitioned by listing and city.
    """
    days = raw.select(
        text(raw, "listing_id").alias("listing_id"),
        parse_date(text(raw, "date")).alias("date"),
        parse_flag(text(raw, "available")).alias("available"),
        F.col("_source_city").alias("city"),
        F.col("_source_quarter").alias("quarter_label"),
    )
    per_day = first_per_day(days, "date", LISTING_KEYS, cluster_by=("listing_id", "city"))
    return per_day.select(
        "listing_id",
        date_key("date").alias("date_key"),
        "available",
        flag_parsed("available").alias("has_valid_availability"),
        "city",
        "quarter_label",
    )

# Reference SQL (DuckDB) for the silver layer, over the raw tables as views of the same names.
# Integer text: sign, digits and an optional fraction, truncated. Dates: year, optional
# month and day of one or two digits, then an optional time part.
SQL_INT = (
    "TRY_CAST(NULLIF(regexp_extract(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), "
    "'^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"
)
_SQL_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(13))"
SQL_DATE = (
    "TRY_CAST(CASE WHEN regexp_matches(" + _SQL_TRIM + ", '^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$') THEN "
    "regexp_extract(" + _SQL_TRIM + ", '^([0-9]{{4}})', 1) || '-' || "
    "lpad(COALESCE(NULLIF(regexp_extract(" + _SQL_TRIM + ", '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') || '-' || "
    "lpad(COALESCE(NULLIF(regexp_extract(" + _SQL_TRIM + ", '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') "
    "END AS DATE)"
)
SQL_DOUBLE = (
    "CASE WHEN regexp_matches(" + _SQL_TRIM + ", "
    "'^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity))$') "
    "THEN TRY_CAST(" + _SQL_TRIM + " AS DOUBLE) END"
)
SQL_FLAG = "CASE WHEN {c} = 't' THEN TRUE WHEN {c} = 'f' THEN FALSE END"

CLEAN_LISTINGS_SQL = f"""
clean_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_id, city, quarter_label
      ORDER BY host_id NULLS LAST, host_since_date NULLS LAST, host_is_superhost NULLS LAST,
               host_listings_count NULLS LAST, neighbourhood NULLS LAST, room_type NULLS LAST,
               accommodates NULLS LAST, bedrooms NULLS LAST, bathrooms_text NULLS LAST, price NULLS LAST,
               number_of_reviews NULLS LAST, has_reviews NULLS LAST, review_scores_rating NULLS LAST,
               _ingested_at NULLS LAST) AS rn
    FROM (
      SELECT id AS listing_id, host_id,
        {SQL_DATE.format(c="host_since")} AS host_since_date,
        {SQL_FLAG.format(c="host_is_superhost")} AS host_is_superhost,
        {SQL_INT.format(c="host_listings_count")} AS host_listings_count,
        neighbourhood_cleansed AS neighbourhood,
        CASE WHEN lower(room_type) LIKE '%entire%' THEN 'Entire place'
             WHEN lower(room_type) LIKE '%private%' THEN 'Private room'
             WHEN lower(room_type) LIKE '%shared%' THEN 'Shared room'
             WHEN lower(room_type) LIKE '%hotel%' THEN 'Hotel room'
             ELSE room_type END AS room_type,
        {SQL_INT.format(c="accommodates")} AS accommodates,
        {SQL_INT.format(c="bedrooms")} AS bedrooms,
        bathrooms_text,
        {SQL_DOUBLE.format(c="regexp_replace(price, '[$,]', '', 'g')")} AS price,
        {SQL_INT.format(c="number_of_reviews")} AS number_of_reviews,
        COALESCE({SQL_INT.format(c="number_of_reviews")} > 0, FALSE) AS has_reviews,
        {SQL_DOUBLE.format(c="review_scores_rating")} AS review_scores_rating,
        _source_city AS city, _source_quarter AS quarter_label, timezone('UTC', _ingested_at) AS _ingested_at
      FROM listing_snapshots) t) r
  WHERE rn = 1)"""

TYPED_CALENDAR_SQL = f"""
typed_calendar AS (
  SELECT listing_id,
    {SQL_DATE.format(c='"date"')} AS "date",
    {SQL_FLAG.format(c="available")} AS available,
    {SQL_FLAG.format(c="available")} IS NOT NULL AS has_valid_availability,
    {SQL_INT.format(c="minimum_nights")} AS minimum_nights,
    {SQL_INT.format(c="maximum_nights")} AS maximum_nights,
    COALESCE({SQL_INT.format(c="minimum_nights")} > {SQL_INT.format(c="maximum_nights")}, FALSE) AS has_nights_anomaly,
    _source_city AS city, _source_quarter AS quarter_label, timezone('UTC', _ingested_at) AS _ingested_at
  FROM calendar_snapshots)"""

CLEAN_CALENDAR_SQL = f"""{TYPED_CALENDAR_SQL},
clean_calendar AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_id, "date", city, quarter_label
      ORDER BY available NULLS LAST, has_valid_availability NULLS LAST, minimum_nights NULLS LAST,
               maximum_nights NULLS LAST, has_nights_anomaly NULLS LAST, _ingested_at NULLS LAST) AS rn
    FROM typed_calendar) r
  WHERE rn = 1)"""

CLEAN_LISTINGS_QUERY_SQL = f"WITH {CLEAN_LISTINGS_SQL} SELECT * FROM clean_listings"
CLEAN_CALENDAR_QUERY_SQL = f"WITH {CLEAN_CALENDAR_SQL} SELECT * FROM clean_calendar"

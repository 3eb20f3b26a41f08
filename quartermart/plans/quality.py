"""Quality profiles of the raw snapshots and of what each layer kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.functions import normalize_category, parse_date, parse_double, parse_flag, parse_int, parse_money
from quartermart.operators import profile
from quartermart.plans.gold import DIM_NEIGHBOURHOOD_SQL, FACT_CALENDAR_SQL, FACT_LISTING_SQL, _with
from quartermart.plans.silver import (
    CLEAN_CALENDAR_SQL,
    CLEAN_LISTINGS_SQL,
    SQL_DATE,
    SQL_DOUBLE,
    TYPED_CALENDAR_SQL,
    typed_calendar,
)
from quartermart.sources.snapshots import CALENDAR_COLUMNS, LISTINGS_COLUMNS

LINEAGE = ("_source_city", "_source_quarter", "_ingested_at")
RAW_SNAPSHOT = {"city": "_source_city", "quarter_label": "_source_quarter"}
SILVER_SNAPSHOT = {"city": "city", "quarter_label": "quarter_label"}


def dedupe_report(raw_listings: DataFrame, silver_listings: DataFrame, raw_calendar: DataFrame, silver_calendar: DataFrame) -> DataFrame:
    return profile.dedupe_report(raw_listings, silver_listings, "listings").unionByName(
        profile.dedupe_report(raw_calendar, silver_calendar, "calendar")
    )


def snapshot_counts(layers: dict[str, tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Rows per city and label at each named layer."""
    out = None
    for layer, (df, by) in layers.items():
        one = profile.snapshot_counts(df, by, layer)
        out = one if out is None else out.unionByName(one)
    return out


def price_null_rate(raw_listings: DataFrame) -> DataFrame:
    return profile.null_rate(raw_listings, parse_money(F.col("price")))


def calendar_price_coverage(raw_calendar: DataFrame) -> DataFrame:
    price = F.col("price")
    return profile.column_coverage(raw_calendar, price.isNotNull() & (price != ""), "_source_quarter", "quarter_label")


def calendar_flag_counts(raw_calendar: DataFrame) -> DataFrame:
    typed = typed_calendar(raw_calendar)
    return profile.flag_counts(
        typed,
        {
            "nights_anomaly_rows": F.col("has_nights_anomaly"),
            "invalid_availability_rows": ~F.col("has_valid_availability"),
            "null_date_rows": F.col("date").isNull(),
        },
    )


def room_type_mapping_report(raw_listings: DataFrame) -> DataFrame:
    return profile.mapping_report(raw_listings, "room_type", normalize_category(F.col("room_type")), "raw_room_type", "room_type")


def column_null_profile(raw_listings: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    def one(df: DataFrame, dataset: str) -> DataFrame:
        cols = [c for c in df.columns if c not in LINEAGE]
        return profile.column_null_profile(df, RAW_SNAPSHOT, cols, dataset)

    return one(raw_listings, "listings").unionByName(one(raw_calendar, "calendar"))


def values_lost_in_cleaning(raw_listings: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    """Every raw text that cleaning cannot read and turns into NULL, to show which formats the parsers miss."""
    parsers = {
        "listings": {
            "host_since": parse_date, "host_is_superhost": parse_flag, "host_listings_count": parse_int, "accommodates": parse_int,
            "bedrooms": parse_int, "number_of_reviews": parse_int, "review_scores_rating": parse_double, "price": parse_money,
        },
        "calendar": {"date": parse_date, "available": parse_flag, "minimum_nights": parse_int, "maximum_nights": parse_int},
    }

    def one(df: DataFrame, dataset: str) -> DataFrame:
        parsed = {c: parse(F.col(c)) for c, parse in parsers[dataset].items() if c in df.columns}
        return profile.unread_values(df, parsed, list(RAW_SNAPSHOT.values()), dataset)

    return one(raw_listings, "listings").unionByName(one(raw_calendar, "calendar"))


def duplicate_conflicts(raw_listings: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    """Keys occurring twice or more in the raw tables, with the number of distinct versions."""
    lcols = [c for c in raw_listings.columns if c != "_ingested_at"]
    listings = profile.duplicate_groups(raw_listings, ["id", "_source_city", "_source_quarter"], lcols).select(
        F.lit("listings").alias("dataset"),
        F.col("_k0").alias("listing_id"),
        F.col("_k1").alias("city"),
        F.col("_k2").alias("quarter_label"),
        F.lit(None).cast("date").alias("date"),
        F.col("row_count").cast("long"),
        F.col("versions").cast("long"),
    )
    ccols = [c for c in raw_calendar.columns if c != "_ingested_at"]
    parsed_date = parse_date(F.col("date"))
    calendar = profile.duplicate_groups(raw_calendar, ["listing_id", parsed_date, "_source_city", "_source_quarter"], ccols).select(
        F.lit("calendar").alias("dataset"),
        F.col("_k0").alias("listing_id"),
        F.col("_k2").alias("city"),
        F.col("_k3").alias("quarter_label"),
        F.col("_k1").alias("date"),
        F.col("row_count").cast("long"),
        F.col("versions").cast("long"),
    )
    return listings.unionByName(calendar)


# Reference SQL (DuckDB) for the profiles, over the raw tables as views of the same names.
DEDUPE_REPORT_SQL = _with(CLEAN_LISTINGS_SQL, CLEAN_CALENDAR_SQL) + """
SELECT 'listings' AS dataset, (SELECT count(*) FROM listing_snapshots) AS rows_before,
       (SELECT count(*) FROM clean_listings) AS rows_after,
       (SELECT count(*) FROM listing_snapshots) - (SELECT count(*) FROM clean_listings) AS rows_removed
UNION ALL
SELECT 'calendar', (SELECT count(*) FROM calendar_snapshots), (SELECT count(*) FROM clean_calendar),
       (SELECT count(*) FROM calendar_snapshots) - (SELECT count(*) FROM clean_calendar)"""

SNAPSHOT_COUNTS_SQL = _with(CLEAN_LISTINGS_SQL, CLEAN_CALENDAR_SQL, DIM_NEIGHBOURHOOD_SQL, FACT_LISTING_SQL, FACT_CALENDAR_SQL) + """
SELECT 'bronze_listings' AS layer, _source_city AS city, _source_quarter AS quarter_label, count(*) AS row_count FROM listing_snapshots GROUP BY ALL
UNION ALL SELECT 'bronze_calendar', _source_city, _source_quarter, count(*) FROM calendar_snapshots GROUP BY ALL
UNION ALL SELECT 'silver_listings', city, quarter_label, count(*) FROM clean_listings GROUP BY ALL
UNION ALL SELECT 'silver_calendar', city, quarter_label, count(*) FROM clean_calendar GROUP BY ALL
UNION ALL SELECT 'fact_listing_snapshot', city, quarter_label, count(*) FROM fact_listing_snapshot GROUP BY ALL
UNION ALL SELECT 'fact_calendar_availability', city, quarter_label, count(*) FROM fact_calendar_availability GROUP BY ALL"""

PRICE_NULL_RATE_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE p IS NULL) AS null_price_rows,
       100.0 * count(*) FILTER (WHERE p IS NULL) / NULLIF(count(*), 0) AS null_price_pct
FROM (SELECT {SQL_DOUBLE.format(c="regexp_replace(price, '[$,]', '', 'g')")} AS p FROM listing_snapshots) x"""

CALENDAR_PRICE_COVERAGE_SQL = """
SELECT _source_quarter AS quarter_label, count(*) FILTER (WHERE price IS NOT NULL AND price <> '') AS priced_rows,
       count(*) AS total_rows
FROM calendar_snapshots GROUP BY ROLLUP (_source_quarter)"""

CALENDAR_FLAG_COUNTS_SQL = "WITH " + TYPED_CALENDAR_SQL + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE has_nights_anomaly) AS nights_anomaly_rows,
       count(*) FILTER (WHERE NOT has_valid_availability) AS invalid_availability_rows,
       count(*) FILTER (WHERE "date" IS NULL) AS null_date_rows
FROM typed_calendar"""

ROOM_TYPE_MAPPING_REPORT_SQL = """
SELECT room_type AS raw_room_type,
       CASE WHEN lower(room_type) LIKE '%entire%' THEN 'Entire place'
            WHEN lower(room_type) LIKE '%private%' THEN 'Private room'
            WHEN lower(room_type) LIKE '%shared%' THEN 'Shared room'
            WHEN lower(room_type) LIKE '%hotel%' THEN 'Hotel room'
            ELSE room_type END AS room_type,
       count(*) AS row_count
FROM listing_snapshots GROUP BY 1, 2"""


def _null_profile_sql(table: str, dataset: str, columns: tuple[str, ...]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL OR trim(\"{c}\") = '') AS \"{c}\"" for c in columns)
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
SELECT '{dataset}' AS dataset, city, quarter_label, column_name, total_rows, missing_rows FROM (
  UNPIVOT (SELECT _source_city AS city, _source_quarter AS quarter_label, count(*) AS total_rows, {counts}
           FROM {table} GROUP BY ALL)
  ON {cols} INTO NAME column_name VALUE missing_rows) u"""


COLUMN_NULL_PROFILE_SQL = (
    _null_profile_sql("listing_snapshots", "listings", LISTINGS_COLUMNS)
    + " UNION ALL "
    + _null_profile_sql("calendar_snapshots", "calendar", CALENDAR_COLUMNS)
)

DUPLICATE_CONFLICTS_SQL = f"""
SELECT 'listings' AS dataset, id AS listing_id, _source_city AS city, _source_quarter AS quarter_label,
       CAST(NULL AS DATE) AS "date", sum(n) AS row_count, count(*) AS versions
FROM (SELECT id, _source_city, _source_quarter, count(*) AS n
      FROM listing_snapshots GROUP BY {", ".join(c for c in LISTINGS_COLUMNS)}, _source_city, _source_quarter) v
GROUP BY id, _source_city, _source_quarter HAVING sum(n) >= 2
UNION ALL
SELECT 'calendar', listing_id, _source_city, _source_quarter, d, sum(n), count(*)
FROM (SELECT listing_id, {SQL_DATE.format(c='"date"')} AS d, _source_city, _source_quarter, count(*) AS n
      FROM calendar_snapshots GROUP BY {", ".join(f'"{c}"' for c in CALENDAR_COLUMNS)}, _source_city, _source_quarter) v
GROUP BY listing_id, d, _source_city, _source_quarter HAVING sum(n) >= 2"""

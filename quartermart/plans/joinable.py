"""Facts stored so that they join by listing without being redistributed.

Both copies are dealt into the same number of buckets by listing, city and snapshot. Equal keys then lie in
buckets of the same number, and Spark joins bucket with bucket. With the snapshot in the key, a listing that
holds many rows is spread over as many buckets as it has snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.plans.gold import _with
from quartermart.plans.silver import CLEAN_CALENDAR_SQL, CLEAN_LISTINGS_SQL

KEYS = ("listing_id", "city", "quarter_label")


def store_bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write a copy of ``df`` under ``path`` in buckets by KEYS, and return it as a table that knows its buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, *KEYS)  # one task and one file for each bucket
    rows.write.format("parquet").bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)


def snapshot_coverage(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per snapshot, how many rows of either fact there are, and how many meet a row of the other one."""
    count = lambda df, name: df.groupBy(*KEYS).agg(F.count("*").alias(name))
    both = count(listings, "l").join(count(calendar, "c"), list(KEYS), "full").select("city", "quarter_label", *(F.coalesce(c, F.lit(0)).alias(c) for c in "lc"))
    return both.groupBy("city", "quarter_label").agg(
        F.sum("l").alias("listings"), F.sum("c").alias("calendar_rows"),
        F.sum(F.when(F.col("l") > 0, F.col("c")).otherwise(0)).alias("matched_calendar_rows"),
        F.sum(F.when(F.col("c") == 0, F.col("l")).otherwise(0)).alias("listings_without_calendar"),
    )


# Reference SQL (DuckDB); the facts have exactly the silver tables' keys.
SNAPSHOT_COVERAGE_SQL = _with(CLEAN_LISTINGS_SQL, CLEAN_CALENDAR_SQL) + """,
l AS (SELECT listing_id, city, quarter_label, count(*) AS n FROM clean_listings GROUP BY ALL),
c AS (SELECT listing_id, city, quarter_label, count(*) AS n FROM clean_calendar GROUP BY ALL)
SELECT city, quarter_label, CAST(sum(COALESCE(l.n, 0)) AS BIGINT) AS listings, CAST(sum(COALESCE(c.n, 0)) AS BIGINT) AS calendar_rows,
       CAST(COALESCE(sum(c.n) FILTER (WHERE l.n > 0), 0) AS BIGINT) AS matched_calendar_rows,
       CAST(COALESCE(sum(l.n) FILTER (WHERE c.n IS NULL), 0) AS BIGINT) AS listings_without_calendar
FROM l FULL JOIN c USING (listing_id, city, quarter_label)
GROUP BY city, quarter_label"""

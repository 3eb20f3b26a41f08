"""The raw tables the mart starts from, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_snapshots"
CALENDAR = "calendar_snapshots"
NEIGHBOURHOODS = "neighbourhood_lists"
MANIFEST = "snapshot_manifest"
LANDED = "landed_files"

RAW_TABLES = (LISTINGS, CALENDAR, NEIGHBOURHOODS, MANIFEST, LANDED)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

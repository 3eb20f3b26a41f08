"""Recover the neighbourhood of listings whose name is only written differently from the published one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.operators.relational import lookup_key
from quartermart.plans.gold import FACT_LISTING_COLUMNS

NAME = {"neighbourhood": "neighbourhood_name", "city": "city"}


def comparable(names: DataFrame, name: str) -> DataFrame:
    """Add ``comparable``: the name composed canonically, in full upper case, without white space at its ends.

    Spark has no function that composes accents, so this runs in Python; pass distinct names.
    """

    @F.pandas_udf("string")
    def spell(column: pd.Series) -> pd.Series:
        return column.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).upper().strip())

    return names.withColumn("comparable", spell(name))


def neighbourhood_repairs(listings: DataFrame, dim: DataFrame) -> DataFrame:
    """Each name without a key, how many silver listing rows carry it, and the published name and key it stands for.

    Names match if they are comparable within their city; a missing accent or a misspelling is no match.
    Of several published names the first in code-point order counts. Without one, name and key are NULL.
    """
    missing = lookup_key(listings, dim, NAME, "neighbourhood_key").where("neighbourhood_key is null")
    names = comparable(missing.groupBy("city", "neighbourhood").agg(F.count("*").alias("listing_count")), "neighbourhood")
    published = comparable(dim.select("city", "neighbourhood_name", "neighbourhood_key"), "neighbourhood_name")
    first = published.groupBy("city", "comparable").agg(F.min(F.struct("neighbourhood_name", "neighbourhood_key")).alias("found"))
    return names.join(first, ["city", "comparable"], "left").select("city", "neighbourhood", "listing_count", "found.*")


def repaired_fact(listings: DataFrame, dim: DataFrame, repairs: DataFrame) -> DataFrame:
    """The listing snapshot fact with recovered keys; rows that had a key keep it."""
    found = repairs.where("neighbourhood_key is not null").select("city", "neighbourhood", F.col("neighbourhood_key").alias("recovered"))
    keyed = lookup_key(listings, dim, NAME, "neighbourhood_key").join(found, ["city", "neighbourhood"], "left")
    return keyed.withColumn("neighbourhood_key", F.coalesce("neighbourhood_key", "recovered")).select(*FACT_LISTING_COLUMNS)

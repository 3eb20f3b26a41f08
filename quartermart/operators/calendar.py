"""A date dimension generated inside Spark from the bounds of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_dimension(bounds: DataFrame, lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive, with calendar attributes.

    ``bounds`` is a one-row frame (see ``profile.date_bounds``); NULL bounds give no
    rows. The days are generated with ``sequence`` and ``explode``: no value passes
    through the driver.
    """
    days = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d.alias("date"),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.quarter(d).alias("quarter"),
    )


def date_key(c: str) -> F.Column:
    """Integer ``yyyyMMdd`` key of a date column; NULL stays NULL."""
    d = F.col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")

"""A nightly price for every listing snapshot, learned from all prices but its own.

The estimate has two parts: how expensive the snapshot is, and how much dearer or cheaper the listing was than
its snapshots at other times. A listing without another price takes the second part from
listings like it: each group of city, snapshot, room type, size and neighbourhood is narrower than the
last, and counts the more the more prices it holds.

A row's own price is taken out of every sum it entered. Sums are of whole numbers (millionths of a
natural logarithm), so nothing of it is left, not even a rounding error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

#: Each group lies within the one before it; the first holds all rows.
GROUPS = ("city", "quarter_label", "room_type", "accommodates", "neighbourhood")
SCALE = 1_000_000


def shrunk(total: Column, count: Column, towards: Column, weight: float) -> Column:
    """The mean of ``count`` values, drawn towards another value as if that had been seen ``weight`` times."""
    return F.coalesce((total + weight * towards) / (count + weight), towards)


def estimate_prices(listings: DataFrame, usual: tuple[float, float] = (5.0, 5000.0), group_weight: float = 3.0, own_weight: float = 0.2) -> DataFrame:
    """Silver listings' key and price, with ``estimated_price`` for every row.

    Known prices are positive and finite; those outside ``usual`` count as its nearest end. The estimate
    is NULL only where no other row has a known price.
    """
    known = (F.col("price") > 0) & (F.col("price") < float("inf"))
    log = F.round(F.log(F.greatest(F.lit(usual[0]), F.least(F.lit(usual[1]), "price"))) * SCALE).cast("long")
    rows = listings.select("listing_id", *GROUPS, "price", F.when(known, log).alias("own"))

    # every row's narrowest group, with the sums of all groups around it
    sums = rows.groupBy(*GROUPS).agg(F.coalesce(F.sum("own"), F.lit(0)).alias("s5"), F.count("own").alias("n5"))
    sums = sums.withColumns({f"{c}{k}": F.sum(f"{c}5").over(W.partitionBy(*GROUPS[:k])) for k in range(1, 5) for c in "sn"})
    sums = sums.crossJoin(F.broadcast(sums.agg(F.sum("s5").alias("s0"), F.sum("n5").alias("n0"))))  # one row
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUPS))
    rows = rows.join(sums.withColumnsRenamed({c: f"of_{c}" for c in GROUPS}), same)

    own, one = F.coalesce("own", F.lit(0)), F.col("own").isNotNull().cast("int")
    others = lambda k: (F.col(f"s{k}") - own, F.col(f"n{k}") - one)
    mean = F.try_divide(*others(0))
    for k in (1, 2):
        mean = shrunk(*others(k), mean, group_weight)
    rows = rows.withColumn("snapshot_level", mean)
    mean = F.col("snapshot_level")
    for k in (3, 4, 5):
        mean = shrunk(*others(k), mean, group_weight)
    # how far a price lies from its whole snapshot: only ever used for the listing's other snapshots
    rows = rows.withColumns({"alike": mean, "above": F.round(F.col("own") - F.try_divide("s2", "n2")).cast("long")})
    listing = W.partitionBy("listing_id", "city")  # at most one row a snapshot
    elsewhere = F.coalesce(F.sum("above").over(listing), F.lit(0)) - F.coalesce("above", F.lit(0)), F.count("above").over(listing) - one
    estimate = F.col("snapshot_level") + shrunk(*elsewhere, F.col("alike") - F.col("snapshot_level"), own_weight)
    return rows.withColumn("estimated_price", F.exp(estimate / SCALE)).select("listing_id", "city", "quarter_label", "price", "estimated_price")

"""How many different hosts a city had over any span of snapshots, from one stored summary per snapshot.

A summary is a sketch of fixed size, whatever the number of hosts. Sketches of several snapshots merge into that of
all their hosts, so a span needs no listing rows, and a new snapshot only adds its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W


def host_summaries(listings: DataFrame, precision: int = 14) -> DataFrame:
    """``city, quarter_label, hosts``: a sketch of 2**precision cells, with a standard error of about 1.04 / 2**(precision / 2)."""
    return listings.groupBy("city", "quarter_label").agg(F.hll_sketch_agg("host_id", F.lit(precision)).alias("hosts"))


def hosts_over_spans(summaries: DataFrame) -> DataFrame:
    """One row for each city and pair of its labels, first to last, with the estimated number of distinct hosts between them."""
    starts = summaries.select("city", F.col("quarter_label").alias("first_quarter"))
    spans = starts.join(summaries, "city").where("first_quarter <= quarter_label")
    so_far = W.partitionBy("city", "first_quarter").orderBy("quarter_label").rowsBetween(W.unboundedPreceding, W.currentRow)  # one row a snapshot
    return spans.select(
        "city", "first_quarter", F.col("quarter_label").alias("last_quarter"), F.count("*").over(so_far).cast("int").alias("snapshots"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts").over(so_far)).alias("approx_hosts"),
    )

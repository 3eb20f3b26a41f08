"""Connected components of links between ids, computed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id connected to it) for every id in ``links`` (``a``, ``b``).

    ``links`` is read in every round, so pass a written table. In each round an id takes the smallest
    component among its neighbours, then that component's own component, so long chains shrink by
    half or more. Each round is a written table.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b")
    found = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        least = found.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("least"))
        jump = found.select(F.col("id").alias("least"), F.col("component").alias("next"))
        after = stored(least.join(jump, "least").select("id", F.least("least", "next").alias("component"), (F.least("least", "next") != F.col("component")).alias("moved")), "components")
        moved = after.where("moved").limit(1).count()
        found = after.drop("moved")
        if not moved:
            return found

"""Groups of connected values, however long the chain of links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.session import job_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """``member, leader`` for every value that ``links`` (columns ``a``, ``b``) tie to another: the leader is its group's smallest one.

    Links are rewired towards smaller values until each group is a star around its smallest one. In turn, every
    value hands its larger neighbours, then its smaller ones, to the smallest value it knows. Each round is a
    written table; a value with very many neighbours only ever sends its minimum to them.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = job_folder(spark, "groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def handed_over(pairs: DataFrame) -> DataFrame:
        """Link every neighbour of ``a`` to the smallest among ``a`` and its neighbours."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        told = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return told.union(least).where("a != b").distinct()

    pairs = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        after = written(handed_over(larger))
        if after.join(pairs, ["a", "b"], "left_anti").isEmpty() and pairs.join(after, ["a", "b"], "left_anti").isEmpty():
            leaders = after.groupBy("a").agg(F.min("b").alias("leader")).withColumnRenamed("a", "member")
            return leaders.union(leaders.select("leader", "leader").distinct())
        pairs = after

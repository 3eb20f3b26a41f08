"""Intermediate tables: written to the cluster's shared folder, then read back.

A written table cuts the lineage, survives lost executors and is computed once for all its readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quartermart.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` in a folder of its own and return it read back."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Streaming file-arrival gate over a landing-area listing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.sources import landing


def arrival_status(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Per expected folder: status as in reconciliation, and when it first became present."""
    reconciled = landing.reconcile_files(expected, landed)
    matched = landing.match_landed(expected, landed)
    counted = matched.where(landing._is_data(F.col("_name")) & (F.col("size_bytes") > 0))
    first = counted.groupBy(F.col("expected_folder").alias("_folder")).agg(F.min("modified_at").alias("found_at"))
    out = reconciled.join(first, F.col("expected_folder") == F.col("_folder"), "left")
    return out.select(
        "dataset",
        "city",
        "quarter_label",
        "status",
        F.when(F.col("status") == "FOUND", F.col("found_at")).cast("timestamp").alias("found_at"),
    )


def arrival_gate_handler(
    spark: SparkSession,
    expected: DataFrame,
    log_path: str,
    status_path: str,
    on_ready: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Log each batch of listing rows, recompute the (small) status table, signal readiness.

    The listing is file metadata - one row per landed file - so the status is recomputed
    from the whole log each batch. ``on_ready(batch_id)`` is called once every expected
    file is FOUND.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("_batch").parquet(log_path)
        seen = spark.read.parquet(log_path).drop("_batch")
        status = arrival_status(expected, seen)
        status.write.mode("overwrite").parquet(f"{status_path}/batch={batch_id}")
        ready = status.where(F.col("status") != "FOUND").limit(1).count() == 0
        if ready and on_ready is not None:
            on_ready(batch_id)

    return handle


def latest_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The status table written by the newest batch."""
    df = spark.read.parquet(status_path)
    newest = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == newest).drop("batch")

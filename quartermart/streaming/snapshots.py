"""Streaming maintenance of mart tables from raw snapshot rows.

Calendar occupancy is kept as bits of the days seen (see :func:`calendar_day_events`): per
batch, work grows with the batch only, and the stream holds no state in memory.

Silver listings and host history are kept by a log-and-recompute pattern. Each
micro-batch is first written, whole, into an append-only raw log partitioned by
snapshot (city and label) and batch id; a retried batch overwrites its own batch
partition, so replays never duplicate rows. The derived table is then recomputed from
the log for the snapshots (or cities) the batch touched only, and written with a
dynamic partition overwrite, which replaces those partitions and leaves every other
snapshot's files alone. The derived table is thus always a pure function of the rows
seen so far: late rows, rows arriving in another order and restarts all give the same
result, and a row that wins deduplication can arrive after the row it displaces. A
batch costs one snapshot's listing rows, which are small next to the calendar.

Progress is the streaming checkpoint (offsets and commits), kept in a durable folder
given by the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quartermart.operators.scd2 import scd2_history
from quartermart.plans import history, silver
from quartermart.sources.tables import read_table

SNAPSHOT_COLS = ("_source_city", "_source_quarter")


def _log_batch(batch: DataFrame, batch_id: int, log_path: str) -> list[tuple[str, str]]:
    """Write a micro-batch into the raw log; returns the (city, label) pairs it touched."""
    rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SNAPSHOT_COLS, "_batch")
        .parquet(log_path)
    )
    return [(r[0], r[1]) for r in batch.select(*SNAPSHOT_COLS).distinct().collect()]


def _touched_rows(batch: DataFrame, log_path: str, touched: list[tuple[str, str]]) -> DataFrame:
    log = batch.sparkSession.read.schema(batch.schema).parquet(log_path)
    cond = F.lit(False)
    for city, label in touched:
        cond = cond | ((F.col("_source_city") == city) & (F.col("_source_quarter") == label))
    return log.where(cond)


def _overwrite_partitions(df: DataFrame, path: str, by) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def start(
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a micro-batch stream over ``source`` that hands each batch to ``handler``."""
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def listing_ingest_handler(spark: SparkSession, log_path: str, silver_path: str) -> Callable[[DataFrame, int], None]:
    """Keep silver listings equal to ``clean_listings`` over every raw listing row seen."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _log_batch(batch, batch_id, log_path)
        if not touched:
            return
        cleaned = silver.clean_listings(_touched_rows(batch, log_path, touched))
        _overwrite_partitions(cleaned, silver_path, ("city", "quarter_label"))

    return handle


def calendar_day_events(rows: DataFrame) -> DataFrame:
    """Turn streamed raw calendar rows with a readable availability into days of a listing's month.

    Under the silver rule a listing-day counts towards occupancy once any of its rows has
    a parsed availability, and is booked once any row says booked; both only ever switch
    on. So a day is one bit in ``known`` and one in ``booked`` (bit 0: no date), and combining
    bits gives exactly the batch occupancy, whatever the arrival order and however often
    a row arrives.
    """
    days = rows.select(
        silver.text(rows, "listing_id").alias("listing_id"),
        silver.parse_date(silver.text(rows, "date")).alias("date"),
        silver.parse_flag(silver.text(rows, "available")).alias("available"),
        F.col("_source_city").alias("city"),
        F.col("_source_quarter").alias("quarter_label"),
    ).where(F.col("available").isNotNull())
    numbered = days.withColumn("_number", F.coalesce(F.dayofmonth("date"), F.lit(0)))
    bit = F.expr("shiftleft(1L, _number)")
    return numbered.select(
        *silver.LISTING_KEYS,
        F.date_sub("date", F.col("_number") - 1).alias("month"),
        bit.alias("known"),
        F.when(F.col("available"), 0).otherwise(bit).alias("booked"),
    )


def _combined_days(months: DataFrame) -> DataFrame:
    return months.groupBy(*silver.LISTING_KEYS, "month").agg(F.bit_or("known").alias("known"), F.bit_or("booked").alias("booked"))


def occupancy_delta_handler(deltas_path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's days, one row per listing and month, under its batch id.

    A replayed batch overwrites its own partition.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            _combined_days(batch).withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(deltas_path)
        )

    return handle


def occupancy_from_deltas(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Occupancy per city and snapshot from the days written so far."""
    per = _combined_days(spark.read.parquet(deltas_path)).groupBy("city", "quarter_label").agg(
        F.sum(F.bit_count("known")).cast("long").alias("total_listing_days"),
        F.sum(F.bit_count("booked")).cast("long").alias("booked_days"),
    )
    return per.withColumn("occupancy_rate", F.col("booked_days") / F.col("total_listing_days"))


def host_history_handler(spark: SparkSession, log_path: str, dim_path: str) -> Callable[[DataFrame, int], None]:
    """Keep host history equal to ``build_dim_host_history`` over the listing rows seen.

    History keys include the city, so only the cities a batch touched are rebuilt, from
    all of their logged rows, in label order whatever order the rows arrived in.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _log_batch(batch, batch_id, log_path)
        cities = sorted({c for c, _ in touched})
        if not cities:
            return
        rows = spark.read.schema(batch.schema).parquet(log_path).where(F.col("_source_city").isin(*cities))
        fact = silver.clean_listings(rows)
        dim = scd2_history(history.host_snapshots(fact), history.HOST_KEYS, history.HOST_TRACKED, history.LABEL)
        out = dim.select(*history.DIM_HOST_COLUMNS).withColumn("_city", F.col("city"))
        _overwrite_partitions(out, dim_path, ("_city",))

    return handle


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table maintained by these jobs, with its declared columns and types."""
    return read_table(spark, path, schema)

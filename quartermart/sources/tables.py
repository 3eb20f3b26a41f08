"""Reading and writing stored tables as Parquet.

Parquet has no transactions, and overwriting a folder that the same plan reads destroys
it. Writers therefore refuse a destination that one of the plan's inputs reads, and the
replaceable tables below write every generation to a new folder and switch to it by
appending one row to a small commit log.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnsafeWriteError(ValueError):
    """The destination of a write is read by the plan being written."""


def normal_path(path: str) -> str:
    """A comparable form of a path or URI: local paths and ``file:`` URIs become plain paths."""
    u = urlparse(path)
    if u.scheme in ("", "file"):
        return posixpath.normpath(u.path or "/")
    return f"{u.scheme}://{u.netloc}{posixpath.normpath(u.path or '/')}"


def input_paths(df: DataFrame) -> list[str]:
    """Files the plan reads (empty for plans without file scans)."""
    return list(df.inputFiles())


def guard_destination(df: DataFrame, path: str) -> None:
    """Raise UnsafeWriteError when ``df`` reads files under ``path``."""
    dest = normal_path(path).rstrip("/") + "/"
    for f in input_paths(df):
        if (normal_path(f).rstrip("/") + "/").startswith(dest):
            raise UnsafeWriteError(f"refusing to overwrite {path}: the plan reads it")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table; filters and projections reach the Parquet reader.

    With ``schema`` the columns, partition columns included, get the declared types
    instead of types inferred from folder names, in the declared order.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    guard_destination(df, path)
    df.write.mode("overwrite").parquet(path)


@contextmanager
def side_by_side(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Let tasks write up to ``files`` partitions at once instead of sorting their rows by partition first.

    For rows that mostly lie together by partition already; they keep their order.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], rebalance: bool = True) -> None:
    """Replace a whole partitioned table (static overwrite: stale partitions go too).

    Rows are first gathered by partition in tasks of even size, so that not every task writes
    a file into every partition; pass ``rebalance=False`` to keep the rows' own layout.
    """
    guard_destination(df, path)
    if rebalance:
        df = df.hint("rebalance", *map(F.col, by))
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows; existing files are never rewritten."""
    df.write.mode("append").parquet(path)


def typed_view(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Register ``df`` as a replaceable temporary view with exactly the declared columns and types."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.createOrReplaceTempView(name)
    return typed


COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class GenerationalTable:
    """A table replaced by whole generations: write a new folder, then switch to it.

    Layout under ``root``: ``data/g=<uuid>/`` holds each generation and ``_commits/`` an
    append-only Parquet log with one row per switch. Readers take the newest committed
    generation, so a writer stopped half-way leaves the previous generation current, and
    the uncommitted folder is simply ignored. The log also records the label a step
    applied, which lets an interrupted incremental build resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def head(self):
        """The newest commit row, or None."""
        return self.commits().orderBy(F.col("generation").desc()).first()

    def applied_labels(self) -> list[str]:
        rows = self.commits().where(F.col("label").isNotNull()).select("label").distinct().collect()
        return sorted(r[0] for r in rows)

    def read(self) -> DataFrame | None:
        head = self.head()
        return None if head is None else self.spark.read.parquet(head["folder"])

    def commit(self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = (), before_switch=None) -> str:
        """Write ``df`` to a fresh folder, then append the switch to the log.

        ``before_switch`` is called between the two; if it raises, the new folder stays
        uncommitted and readers keep the previous generation.
        """
        head = self.head()
        generation = 0 if head is None else head["generation"] + 1
        folder = f"{self.root}/data/g={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        if before_switch is not None:
            before_switch()
        entry = self.spark.createDataFrame(
            [(generation, folder, label)], "generation long, folder string, label string"
        ).withColumn("committed_at", F.current_timestamp())
        entry.select(*COMMIT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.log_path)
        return folder

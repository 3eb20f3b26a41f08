"""Quality profiles returned as DataFrames: counts, rates, coverage and conflicts.

Each profile is one aggregation over its input, so it costs one scan and at most one
shuffle of partial aggregates.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> Column:
    return F.count(F.lit(1))


def dedupe_report(before: DataFrame, after: DataFrame, dataset: str) -> DataFrame:
    """Rows before and after deduplication, and the rows removed, as one row."""
    b = before.agg(row_count(before).alias("rows_before"))
    a = after.agg(row_count(after).alias("rows_after"))
    return b.crossJoin(a).select(
        F.lit(dataset).alias("dataset"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def snapshot_counts(df: DataFrame, by: Mapping[str, str], layer: str) -> DataFrame:
    """Rows per snapshot at one layer; ``by`` maps output names to input columns."""
    return df.groupBy(*[F.col(src).alias(out) for out, src in by.items()]).agg(row_count(df).alias("row_count")).select(
        F.lit(layer).alias("layer"), *by.keys(), "row_count"
    )


def null_rate(df: DataFrame, parsed: Column) -> DataFrame:
    """Rows, rows where ``parsed`` is NULL, and their percentage (NULL without rows)."""
    return df.agg(
        row_count(df).alias("total_rows"),
        F.count_if(parsed.isNull()).alias("null_price_rows"),
    ).select(
        "total_rows",
        "null_price_rows",
        F.try_divide(F.col("null_price_rows") * 100.0, F.col("total_rows")).alias("null_price_pct"),
    )


def column_coverage(df: DataFrame, present: Column, by: str, out_by: str) -> DataFrame:
    """Rows carrying a value, and all rows, per ``by`` plus one total row with ``out_by`` NULL."""
    return (
        df.rollup(F.col(by).alias(out_by))
        .agg(F.count_if(present).alias("priced_rows"), row_count(df).alias("total_rows"))
        .select(out_by, "priced_rows", "total_rows")
    )


def flag_counts(df: DataFrame, rules: Mapping[str, Column], total: str = "total_rows") -> DataFrame:
    """One row: all rows, and the rows meeting each named condition."""
    return df.agg(row_count(df).alias(total), *[F.count_if(cond).alias(name) for name, cond in rules.items()])


def mapping_report(df: DataFrame, raw: str, normalized: Column, raw_out: str, norm_out: str) -> DataFrame:
    """Frequency of each raw value and the value it normalises to."""
    return df.groupBy(F.col(raw).alias(raw_out), normalized.alias(norm_out)).agg(row_count(df).alias("row_count"))


def date_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: the least and greatest non-NULL value of ``col`` (both NULL when none)."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def snapshot_labels(df: DataFrame, col: str, out: str = "quarter_label") -> DataFrame:
    """Distinct labels with their 1-based position in ascending text order.

    The ranking window runs over the distinct labels only, whose number is bounded by the
    count of snapshots taken, not by the data.
    """
    labels = df.select(F.col(col).alias(out)).where(F.col(out).isNotNull()).distinct()
    return labels.withColumn("position", F.row_number().over(Window.orderBy(out)).cast("int"))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    out = None
    for name, df in tables.items():
        one = df.agg(row_count(df).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def missing_text(c: str) -> Column:
    """A raw text value is missing when NULL or empty after trimming blanks."""
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def column_null_profile(df: DataFrame, by: Mapping[str, str], columns: Sequence[str], dataset: str) -> DataFrame:
    """Per snapshot and column: rows, and rows where the value is missing.

    One aggregation computes every column's count; ``unpivot`` then turns the wide
    row into one row per column.
    """
    agg = df.groupBy(*[F.col(src).alias(out) for out, src in by.items()]).agg(
        row_count(df).alias("total_rows"),
        *[F.count_if(missing_text(c)).alias(f"_m_{i}") for i, c in enumerate(columns)],
    )
    long = agg.unpivot(
        [*by.keys(), "total_rows"],
        [F.col(f"_m_{i}").alias(c) for i, c in enumerate(columns)],
        "column_name",
        "missing_rows",
    )
    return long.select(F.lit(dataset).alias("dataset"), *by.keys(), "column_name", "total_rows", "missing_rows")


def duplicate_groups(df: DataFrame, keys: Sequence[Column | str], compared: Sequence[str]) -> DataFrame:
    """Keys with two or more rows: row count and number of distinct versions over ``compared``.

    Rows are first counted per key, reading the key columns alone; only rows whose key repeats are
    compared whole. Versions compare values exactly, NULL equal to NULL.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_k{i}" for i in range(len(key_cols))]
    named = [c.alias(n) for c, n in zip(key_cols, key_names)]
    repeated = df.groupBy(*named).agg(row_count(df).alias("row_count")).where(F.col("row_count") >= 2)
    rows, own = df.select(*named, *compared), repeated.select(*[F.col(n).alias(f"{n}_repeated") for n in key_names])
    same_key = functools.reduce(operator.and_, [F.col(n).eqNullSafe(F.col(f"{n}_repeated")) for n in key_names])
    return (
        rows.join(own, same_key, "left_semi")
        .groupBy(*key_names, *compared)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key_names)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
    )


def unread_values(df: DataFrame, parsed: Mapping[str, Column], by: Sequence[str], dataset: str) -> DataFrame:
    """Raw texts, neither NULL nor blank, that a column's parser turns into NULL.

    ``parsed`` maps each raw column to its parsed form. One row per column and text, with the rows
    and the groups of ``by`` that hold it.
    """
    lost = [F.when((F.trim(F.col(c)) != "") & p.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, p in parsed.items()]
    found = df.select(*by, F.explode(F.array_compact(F.array(*lost))).alias("v")).groupBy("v.column_name", "v.raw_value", *by).agg(F.count(F.lit(1)).alias("n"))
    counts = found.groupBy("column_name", "raw_value").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("snapshot_count"))
    return counts.select(F.lit(dataset).alias("dataset"), "column_name", "raw_value", "row_count", "snapshot_count")

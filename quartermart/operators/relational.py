"""Lookups, per-key row choice, shares and ranked top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermart.operators.dedupe import first_by


def lookup_key(fact: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str) -> DataFrame:
    """Left-join ``dim[key]`` onto ``fact`` where ``fact[f] == dim[d]`` for every ``f -> d`` in ``on``.

    Unmatched rows, including NULL lookup values, get a NULL key. ``dim`` must be unique
    on its lookup columns, so the fact keeps its row count. The join strategy is left to
    Spark: a small dimension is broadcast by its measured size, a large one sort-merged.
    """
    renamed = {d: f"_lk_{i}" for i, d in enumerate(on.values())}
    right = dim.select(*[F.col(d).alias(a) for d, a in renamed.items()], F.col(key).alias("_lk_key"))
    cond = None
    for f, d in on.items():
        term = fact[f] == right[renamed[d]]
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, "left")
    return joined.select(*[fact[c] for c in fact.columns], F.col("_lk_key").alias(key))


def preferred_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key, the first by ``order_by``."""
    return first_by(df, keys, order_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], snapshot: str, tie_break: Sequence[Column] = ()) -> DataFrame:
    """Each key's row from its own greatest snapshot label, so keys that vanish remain."""
    return first_by(df, keys, [F.col(snapshot).desc_nulls_last(), *tie_break])


def share_of_group(df: DataFrame, partition: Sequence[str], count_col: str, out: str) -> DataFrame:
    """Add ``out = count_col / sum(count_col)`` over each partition; shares of a partition sum to 1."""
    w = Window.partitionBy(*partition)
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def top_k_with_ties(df: DataFrame, partition: Sequence[str], metric: str, k: int, rank_col: str = "rnk") -> DataFrame:
    """Rows whose rank (with gaps, largest metric first) is at most ``k``; ties at ``k`` all stay."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by a given order (a top-k; ``n = 0`` gives a typed empty frame)."""
    return df.orderBy(*order_by).limit(n)

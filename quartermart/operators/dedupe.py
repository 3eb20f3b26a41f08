"""Deduplication: one row per key, chosen by a total order rather than at random."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_struct(cols: Sequence[str], prefix: str = "_") -> Column:
    """A struct that orders ascending by ``cols`` in turn, with NULLs after every value.

    Each column contributes an ``is null`` flag followed by the value, so comparing two
    structs compares the columns left to right with NULLs last.
    """
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"{prefix}n{i}"))
        fields.append(F.col(c).alias(f"{prefix}v{i}"))
    return F.struct(*fields)


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key; NULL keys group together.

    The kept row is the first by ``order_by`` (default: every non-key column in its
    declared order), ascending with NULLs last, so the result does not depend on input
    order or partitioning. It is a grouped ``min`` over an ordering struct, so Spark
    combines duplicates before the shuffle: a hot key costs one row per map task.

    ``cluster_by``, a subset of the keys, hash-partitions the rows on those columns
    instead. The result then stays partitioned by them, so later groupings and windows
    on the same columns need no further shuffle; duplicates are combined after the
    shuffle, so use it only where no value of ``cluster_by`` is hot.
    """
    keys = list(keys)
    if cluster_by:
        df = df.repartition(*cluster_by)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    carried = [c for c in rest if c not in order]
    packed = F.struct(
        nulls_last_struct(order, "_o").alias("o"),
        *[F.col(c).alias(c) for c in carried],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    chosen = {c: F.col(f"_best.o._ov{i}") for i, c in enumerate(order)}
    chosen.update({c: F.col(f"_best.{c}") for c in carried})
    return best.select(*[F.col(c) if c in keys else chosen[c].alias(c) for c in df.columns])


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by arbitrary sort expressions (mixed directions allowed).

    Uses ``row_number() == 1``; Spark plans it with a partial per-key limit before the
    shuffle, so duplicates are trimmed map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_day(df: DataFrame, day: str, keys: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` and ``day``, the one that :func:`dedupe` keeps, for tables with a row a day.

    Days of a month with the same values travel as one row with a bit for each day (bit 0: no date), so
    the shuffle and the sort handle far fewer rows than there are days. In order of the values, a row
    then keeps those of its days that no row before it has. The result is partitioned by ``cluster_by``,
    a subset of the keys, in a fixed number of partitions: judged by their size in bits, too many days would be merged into one.
    """
    rest = [c for c in df.columns if c != day and c not in keys]
    number = F.coalesce(F.dayofmonth(day), F.lit(0))
    months = df.withColumn("_number", number).withColumns({"_month": F.date_sub(day, F.col("_number") - 1), "_bit": F.expr("shiftleft(1, _number)")})
    packed = months.groupBy(*keys, "_month", *rest).agg(F.bit_or("_bit").alias("_days"))
    packed = packed.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cluster_by)
    earlier = Window.partitionBy(*keys, "_month").orderBy(*(F.col(c).asc_nulls_last() for c in rest)).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("_days").over(earlier), F.lit(0))
    own = packed.withColumn("_own", F.col("_days").bitwiseAND(F.bitwise_not(taken))).where("_own != 0")
    days = own.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(31)))).where("_own & shiftleft(1, _day) != 0")
    return days.withColumn(day, F.date_add("_month", F.col("_day") - 1)).select(*df.columns)

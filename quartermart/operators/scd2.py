"""Type-2 slowly changing dimensions as pure DataFrame transformations.

A dimension row is one version of an entity: the business keys, the tracked columns,
and a validity interval ``[start, end)`` in snapshot labels. The open version has a
NULL end and ``is_current`` true. Labels are compared as text.

Two change tests are offered:

* default - a tracked column changes only when it is non-NULL on both sides and the
  values differ. A NULL against a value is no change and the stored value stays.
  Because the comparison is against the *stored* version, history is a fold over the
  snapshots, not a comparison of neighbours.
* null-safe - NULL is an ordinary value; any difference from the previous snapshot
  opens a version.

Rows with a NULL business key never match a stored version, so they are excluded from
history (and counted by :func:`scd2_change_counts`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VersionColumns:
    """Names of the validity columns of a dimension."""

    start: str = "effective_start_quarter"
    end: str = "effective_end_quarter"
    current: str = "is_current"


DEFAULT_VERSION_COLUMNS = VersionColumns()


class LabelOrderError(ValueError):
    """A snapshot label is older than the newest version already stored."""


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _changed(old: Sequence[Column], new: Sequence[Column], null_safe: bool) -> Column:
    cond = F.lit(False)
    for a, b in zip(old, new):
        term = ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))
        cond = cond | term
    return cond


def scd2_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    label: str,
    null_safe: bool = False,
    names: VersionColumns = DEFAULT_VERSION_COLUMNS,
) -> DataFrame:
    """Whole history from snapshots with one row per key and label.

    Walking labels in ascending text order: a key with no version opens one; a key whose
    snapshot differs from its current version (by the chosen test) closes it at the label
    and opens a new one with the snapshot's values, NULLs included; otherwise nothing
    changes. Keys absent from a snapshot stay current. The result is a pure function of
    the input, so rebuilding never duplicates versions and late snapshots need no
    special care.

    One shuffle on the business key. Per key the work is bounded by the number of
    snapshot labels, never by the number of raw rows.
    """
    keys, tracked = list(keys), list(tracked)
    rows = snapshots.where(keys_present(keys)).select(*keys, label, *tracked)
    if null_safe:
        return _history_null_safe(rows, keys, tracked, label, names)
    return _history_fold(rows, keys, tracked, label, names)


def _history_fold(rows: DataFrame, keys: list[str], tracked: list[str], label: str, names: VersionColumns) -> DataFrame:
    snap = F.struct(F.col(label).alias("_label"), *[F.col(c).alias(c) for c in tracked])
    grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(snap)).alias("_snaps"))

    def step(acc: Column, x: Column) -> Column:
        last = F.try_element_at(acc, F.size(acc))
        differs = _changed([last[c] for c in tracked], [x[c] for c in tracked], null_safe=False)
        return F.when(F.size(acc) == 0, F.array(x)).when(differs, F.concat(acc, F.array(x))).otherwise(acc)

    versions = F.aggregate(F.col("_snaps"), F.filter(F.col("_snaps"), lambda x: F.lit(False)), step)
    spans = F.transform(
        versions,
        lambda v, i: F.struct(
            v.alias("_v"),
            F.try_element_at(versions, i + 2)["_label"].alias("_end"),
        ),
    )
    exploded = grouped.select(*keys, F.explode(spans).alias("_s"))
    return exploded.select(
        *keys,
        *[F.col("_s._v")[c].alias(c) for c in tracked],
        F.col("_s._v._label").alias(names.start),
        F.col("_s._end").alias(names.end),
        F.col("_s._end").isNull().alias(names.current),
    )


def _history_null_safe(rows: DataFrame, keys: list[str], tracked: list[str], label: str, names: VersionColumns) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(label)
    first = F.row_number().over(w) == 1
    differs = _changed([F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked], null_safe=True)
    opened = rows.withColumn("_open", first | differs).where("_open")
    end = F.lead(label).over(w)
    return opened.select(
        *keys,
        *tracked,
        F.col(label).alias(names.start),
        end.alias(names.end),
    ).withColumn(names.current, F.col(names.end).isNull())


def version_pairs(dim: DataFrame, keys: Sequence[str], names: VersionColumns = DEFAULT_VERSION_COLUMNS) -> DataFrame:
    """Pair every closed version with the current version of the same key.

    Columns of the closed version are prefixed ``old_``, those of the current one ``new_``.
    A key with two closed versions gives two pairs.
    """
    keys = list(keys)
    others = [c for c in dim.columns if c not in keys]
    old = dim.where(~F.col(names.current)).select(*keys, *[F.col(c).alias(f"old_{c}") for c in others])
    new = dim.where(F.col(names.current)).select(*keys, *[F.col(c).alias(f"new_{c}") for c in others])
    return old.join(new, keys, "inner")


def changed_keys(current: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keys present in both whose tracked columns differ by the chosen test."""
    keys = list(keys)
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    new = snapshot.where(keys_present(keys)).select(*keys, *tracked)
    joined = cur.join(new, keys, "inner")
    differs = _changed([F.col(f"_cur_{c}") for c in tracked], [F.col(c) for c in tracked], null_safe)
    return joined.where(differs).select(*keys)


def new_entities(snapshot: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Snapshot rows whose key has no current version."""
    return snapshot.where(keys_present(keys)).join(current.select(*keys), list(keys), "left_anti")


def changed_rows(snapshot: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Snapshot rows of the changed keys."""
    return snapshot.join(changed, list(keys), "left_semi")


def scd2_init(snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str], label: str, names: VersionColumns = DEFAULT_VERSION_COLUMNS) -> DataFrame:
    """First load: every keyed row opens at ``label`` as the current version."""
    return snapshot.where(keys_present(keys)).select(
        *keys,
        *tracked,
        F.lit(label).alias(names.start),
        F.lit(None).cast("string").alias(names.end),
        F.lit(True).alias(names.current),
    )


def newest_start(dim: DataFrame, names: VersionColumns = DEFAULT_VERSION_COLUMNS) -> str | None:
    """The greatest start label stored in ``dim`` (a one-row action), or None when empty."""
    return dim.agg(F.max(names.start)).first()[0]


def check_label(dim: DataFrame, label: str, names: VersionColumns = DEFAULT_VERSION_COLUMNS) -> None:
    """Refuse a label older than the newest start already stored (raises LabelOrderError)."""
    newest = newest_start(dim, names)
    if newest is not None and label < newest:
        raise LabelOrderError(f"snapshot {label!r} is older than the newest stored version {newest!r}")


def scd2_close(dim: DataFrame, changed: DataFrame, keys: Sequence[str], label: str, names: VersionColumns = DEFAULT_VERSION_COLUMNS) -> DataFrame:
    """End the current version of each changed key at ``label``; other rows are untouched."""
    keys = list(keys)
    flagged = dim.join(changed.select(*keys).withColumn("_hit", F.lit(True)), keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col(names.current)
    out = flagged.withColumn(names.end, F.when(hit, F.lit(label)).otherwise(F.col(names.end))).withColumn(
        names.current, F.when(hit, F.lit(False)).otherwise(F.col(names.current))
    )
    return out.select(*dim.columns)


def scd2_apply(
    dim: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    label: str,
    null_safe: bool = False,
    names: VersionColumns = DEFAULT_VERSION_COLUMNS,
    check: bool = True,
) -> DataFrame:
    """One incremental step at ``label``: close changed versions, insert changed and new keys.

    ``snapshot`` holds one row per key. Closed versions pass through untouched. Current
    versions and snapshot rows meet in one full outer join on the keys; each joined row
    yields the kept, closed and opened versions it implies. Re-applying the newest label
    changes nothing. With ``check`` a label older than the newest stored start raises
    :class:`LabelOrderError` before any plan runs.
    """
    keys, tracked = list(keys), list(tracked)
    if check:
        check_label(dim, label, names)
    closed = dim.where(~F.col(names.current)).select(*dim.columns)
    cur = dim.where(F.col(names.current)).select(
        *keys, *[F.col(c).alias(f"_c_{c}") for c in tracked], F.col(names.start).alias("_c_start"), F.lit(True).alias("_c_here")
    )
    snap = snapshot.where(keys_present(keys)).select(
        *keys, *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_s_here")
    )
    j = cur.join(snap, keys, "full_outer")
    has_cur = F.coalesce(F.col("_c_here"), F.lit(False))
    has_snap = F.coalesce(F.col("_s_here"), F.lit(False))
    differs = has_cur & has_snap & _changed([F.col(f"_c_{c}") for c in tracked], [F.col(f"_s_{c}") for c in tracked], null_safe)

    def version(prefix: str, start: Column, end: Column, current: Column) -> Column:
        return F.struct(
            *[F.col(f"{prefix}{c}").alias(c) for c in tracked],
            start.alias("start"),
            end.alias("end"),
            current.alias("current"),
        )

    null_label = F.lit(None).cast("string")
    kept = F.when(has_cur & ~differs, version("_c_", F.col("_c_start"), null_label, F.lit(True)))
    ended = F.when(differs, version("_c_", F.col("_c_start"), F.lit(label), F.lit(False)))
    opened = F.when(has_snap & (~has_cur | differs), version("_s_", F.lit(label), null_label, F.lit(True)))
    rows = j.select(*keys, F.explode(F.array_compact(F.array(kept, ended, opened))).alias("_v")).select(
        *keys,
        *[F.col("_v")[c].alias(c) for c in tracked],
        F.col("_v.start").alias(names.start),
        F.col("_v.end").alias(names.end),
        F.col("_v.current").alias(names.current),
    )
    return closed.unionByName(rows.select(*dim.columns))


def scd2_change_counts(
    history: DataFrame,
    snapshots: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    label: str,
    names: VersionColumns = DEFAULT_VERSION_COLUMNS,
) -> DataFrame:
    """Per label: keys whose current version the step closes, new keys, inserted versions, NULL keys.

    Derived from the finished history: a version that is not its key's first was opened
    by a change, the first by a new key. ``labels`` lists every label (one column named
    like ``label``) so that a step that changes nothing still reports zeros.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(names.start)
    starts = history.select(*keys, F.col(names.start).alias(label), (F.row_number().over(w) == 1).alias("_first"))
    per_label = starts.groupBy(label).agg(
        F.count_if(~F.col("_first")).alias("changed_count"),
        F.count_if(F.col("_first")).alias("new_count"),
    )
    null_keys = snapshots.where(~keys_present(keys)).groupBy(label).agg(F.count(F.lit(1)).alias("null_key_count"))
    out = labels.select(label).join(per_label, label, "left").join(null_keys, label, "left")
    return out.select(
        F.col(label),
        F.coalesce("changed_count", F.lit(0)).cast("long").alias("changed_count"),
        F.coalesce("new_count", F.lit(0)).cast("long").alias("new_count"),
        (F.coalesce("changed_count", F.lit(0)) + F.coalesce("new_count", F.lit(0))).cast("long").alias("inserted_count"),
        F.coalesce("null_key_count", F.lit(0)).cast("long").alias("null_key_count"),
    )

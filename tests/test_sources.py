"""Landing-area checks and CSV snapshot reading on small made-up files."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

import pytest
from quartermart.sources.tables import GenerationalTable, UnsafeWriteError, write_table


def manifest(spark, pairs):
    rows = [(c, q, datetime(2025, 1, 1).date(), ["listings", "calendar", "neighbourhoods"]) for c, q in pairs]
    return spark.createDataFrame(rows, "city string, quarter_label string, scrape_date date, datasets array<string>")


def write_gz(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def landed(spark, rows):
    return spark.createDataFrame(
        [(p, s, datetime(2025, 1, 1)) for p, s in rows], "file_path string, size_bytes bigint, modified_at timestamp"
    )


def test_writer_refuses_to_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    with pytest.raises(UnsafeWriteError):
        write_table(spark.read.parquet(path).where("id > 3"), path)
    assert spark.read.parquet(path).count() == 10


def test_generational_table_keeps_previous_generation_when_stopped(spark, tmp_path):
    t = GenerationalTable(spark, str(tmp_path / "g"))
    t.commit(spark.range(3), label="q1")

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        t.commit(spark.range(7), label="q2", before_switch=stop)
    assert t.read().count() == 3 and t.applied_labels() == ["q1"]
    t.commit(spark.range(5), label="q2")
    assert t.read().count() == 5 and t.applied_labels() == ["q1", "q2"]

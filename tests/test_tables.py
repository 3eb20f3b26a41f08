"""Stored tables: builds replace them, copies compare exactly, names stay text, storage errors surface."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quartermart import jobs
from quartermart.plans import questions
from quartermart.sources.tables import GenerationalTable


@pytest.mark.parametrize("job, table", [(jobs.clean_listings, "silver_listings"), (jobs.build_dim_neighbourhood, "dim_neighbourhood"), (jobs.build_dim_host_history, "dim_host")])
def test_a_build_replaces_its_stored_table(spark, sf001, tmp_path, job, table):
    first = sorted(map(tuple, job(spark, sf001, str(tmp_path)).collect()), key=repr)
    again = job(spark, sf001, str(tmp_path))
    assert os.path.exists(tmp_path / table / "_SUCCESS")
    assert sorted(map(tuple, again.collect()), key=repr) == first
    assert all(str(tmp_path / table) in f for f in again.inputFiles())


def test_an_unreadable_commit_log_is_an_error(spark, tmp_path):
    table = GenerationalTable(spark, str(tmp_path / "t"))
    assert table.head() is None
    os.makedirs(table.log_path)
    (tmp_path / "t" / "_commits" / "part-0.parquet").write_text("not a table")  # deliberately damaged
    with pytest.raises(Exception) as e:
        table.head()
    assert not isinstance(e.value, AnalysisException) or e.value.getCondition() != "PATH_NOT_FOUND"


def test_neighbourhood_prices_and_ranks(spark):
    rows = [("n1", "Entire place", 100.0, "q1"), ("n1", "Private room", 50.0, "q1"), ("n1", None, None, "q1"), ("n1", "Entire place", 150.0, "q2"), ("n2", "Private room", 80.0, "q1")]
    fact = spark.createDataFrame(rows, "n string, room_type string, price double, quarter_label string")
    fact = fact.select(F.substring("n", 2, 1).cast("long").alias("neighbourhood_key"), "room_type", "price", "quarter_label", F.lit("c").alias("city"))
    names = spark.createDataFrame([(1, "One", "c"), (2, "Two", "c")], "neighbourhood_key long, neighbourhood_name string, city string")
    prices = questions.avg_price_by_neighbourhood(fact, names)
    got = {(r["neighbourhood_name"], r["quarter_label"]): (r["listing_count"], r["avg_price"], r["avg_price_entire_place"], r["avg_price_private_room"]) for r in prices.collect()}
    assert got == {("One", "q1"): (2, 75.0, 100.0, 50.0), ("One", "q2"): (1, 150.0, 150.0, None), ("Two", "q1"): (1, 80.0, None, 80.0)}
    change = {(r["neighbourhood_name"], r["quarter_label"]): r["change_pct"] for r in questions.price_change_by_neighbourhood(prices).collect()}
    assert change == {("One", "q1"): None, ("One", "q2"): 100.0, ("Two", "q1"): None}
    top = defaultdict(list)
    for r in questions.top_neighbourhoods_by_listing_count(fact, names).collect():
        top[r["quarter_label"]].append((r["rnk"], r["neighbourhood_name"], r["listing_count"]))
    assert {k: sorted(v) for k, v in top.items()} == {"q1": [(1, "One", 3), (2, "Two", 1)], "q2": [(1, "One", 1)]}


def test_serving_views_read_stored_tables(spark, sf001, tmp_path):
    jobs.serving_view_schemas(spark, sf001, str(tmp_path)).collect()
    views = [t.name for t in spark.catalog.listTables() if t.name.startswith("vw_")]
    assert {"vw_forward_occupancy", "vw_host_concentration", "vw_dim_date"} <= set(views)
    for view in views:
        assert all(str(tmp_path) in f or "snapshot_manifest" in f for f in spark.table(view).inputFiles())
        spark.table(view).limit(1).collect()

"""Neighbourhood names that differ in case, blanks or Unicode form only."""

from __future__ import annotations
from quartermart.plans.repair import neighbourhood_repairs


def test_names_match_in_any_spelling_but_not_without_accents(spark):
    published = [("x", "Straße", 1), ("x", "Kadıköy", 2), ("x", "Évora", 3), ("x", "mitte ", 4), ("x", "Mitte", 5), ("y", "Other", 6)]
    dim = spark.createDataFrame(published, "city string, neighbourhood_name string, neighbourhood_key long")
    cases = {"STRASSE": 1, "straße\t": 1, "KADIKÖY": 2, "kadiköy": 2, "Évora": 3, " ÉVORA": 3, "Evora": None, "MITTE": 5, "Other": None, None: None, "": None}
    listings = spark.createDataFrame([("x", name) for name in cases] * 2 + [("x", "Mitte")], "city string, neighbourhood string")
    got = neighbourhood_repairs(listings, dim).collect()
    assert {r["neighbourhood"]: r["neighbourhood_key"] for r in got} == cases
    assert {r["listing_count"] for r in got} == {2} and len(got) == len(cases)

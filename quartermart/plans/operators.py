"""Who really runs how many listings: host accounts that share registration licences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.operators.groups import connected_groups


def operator_groups(raw_listings: DataFrame) -> DataFrame:
    """Each host with its operator, and the operator's hosts, listings and cities.

    Hosts are linked if they carry the same licence in one snapshot, and through others likewise. A
    licence needs a digit; case and blanks at its ends don't matter. Listings are counted over all rows.
    """
    licence = F.translate(F.trim("license"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    carried = raw_listings.where(F.col("license").rlike("[0-9]")).select("host_id", "_source_city", "_source_quarter", licence.alias("licence")).distinct()
    same = ["_source_city", "_source_quarter", "licence"]
    # each host is linked to one of its licence only, so that a much shared licence gives no more links than hosts
    first = carried.groupBy(*same).agg(F.min("host_id").alias("b"))
    groups = connected_groups(carried.join(first, same).select(F.col("host_id").alias("a"), "b"))

    held = raw_listings.select("host_id", "id", "_source_city").distinct()
    owned = held.join(groups, F.col("host_id") == F.col("member"), "left").withColumn("operator_id", F.coalesce("leader", "host_id"))
    sizes = owned.groupBy("operator_id").agg(
        F.count_distinct("host_id").alias("hosts"), F.count_distinct("id", "_source_city").alias("listings"), F.count_distinct("_source_city").alias("cities")
    )
    return owned.select("host_id", "operator_id").distinct().join(sizes, "operator_id").select("host_id", "operator_id", "hosts", "listings", "cities")


OPERATOR_GROUPS_SQL = """
WITH RECURSIVE carried AS (
  SELECT DISTINCT host_id, _source_city AS c, _source_quarter AS q, upper(trim(license, ' ')) AS l FROM listing_snapshots WHERE regexp_matches(license, '[0-9]')),
links AS (SELECT DISTINCT a.host_id AS a, b.host_id AS b FROM carried a JOIN carried b USING (c, q, l)),
reached AS (SELECT DISTINCT host_id AS a, host_id AS b FROM listing_snapshots UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS host_id, min(b) AS operator_id FROM reached GROUP BY a)
SELECT g.host_id, g.operator_id, s.hosts, s.listings, s.cities
FROM groups g JOIN (SELECT operator_id, count(DISTINCT host_id) AS hosts, count(DISTINCT (id, _source_city)) AS listings, count(DISTINCT _source_city) AS cities
                    FROM groups JOIN listing_snapshots USING (host_id) GROUP BY operator_id) s USING (operator_id)"""

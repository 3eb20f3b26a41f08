"""The mart as one object: every layer as a lazy DataFrame over the raw tables, plus the
writers that persist the layers and the views that serve them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quartermart.operators import profile
from quartermart.operators.layout import clustered, same_rows
from quartermart.plans import demand, gold, history, questions, silver
from quartermart.plans import inputs as raw_inputs
from quartermart.sources.tables import read_table, side_by_side, typed_view, write_partitioned, write_table


@dataclass
class RawSnapshots:
    """The raw inputs of the mart: bronze-shaped, all-text snapshot rows with lineage."""

    listings: DataFrame
    calendar: DataFrame
    neighbourhoods: DataFrame
    manifest: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "RawSnapshots":
        return cls(
            raw_inputs.raw(spark, root, raw_inputs.LISTINGS),
            raw_inputs.raw(spark, root, raw_inputs.CALENDAR),
            raw_inputs.raw(spark, root, raw_inputs.NEIGHBOURHOODS),
            raw_inputs.raw(spark, root, raw_inputs.MANIFEST),
        )


class Mart:
    """Every table of the mart, derived lazily from the raw snapshots."""

    def __init__(self, raw: RawSnapshots):
        self.raw = raw

    @cached_property
    def silver_listings(self) -> DataFrame:
        return silver.clean_listings(self.raw.listings)

    @cached_property
    def silver_calendar(self) -> DataFrame:
        return silver.clean_calendar(self.raw.calendar)

    @cached_property
    def dim_neighbourhood(self) -> DataFrame:
        return gold.dim_neighbourhood(self.raw.neighbourhoods, self.raw.manifest)

    @cached_property
    def fact_listing_snapshot(self) -> DataFrame:
        return gold.fact_listing_snapshot(self.silver_listings, self.dim_neighbourhood)

    @cached_property
    def fact_calendar_availability(self) -> DataFrame:
        return gold.fact_calendar_availability(self.silver_calendar)

    @cached_property
    def calendar_day_status(self) -> DataFrame:
        """The availability columns of the calendar fact, computed without the full dedupe."""
        return silver.calendar_day_status(self.raw.calendar)

    @cached_property
    def dim_date(self) -> DataFrame:
        """Every day between the calendar bounds; the bounds come from the parsed raw dates."""
        return gold.dim_date(silver.calendar_dates(self.raw.calendar))

    @cached_property
    def dim_listing_current(self) -> DataFrame:
        return gold.dim_listing_current(self.silver_listings)

    @cached_property
    def dim_host_current(self) -> DataFrame:
        return gold.dim_host_current(self.silver_listings)

    @cached_property
    def dim_host(self) -> DataFrame:
        return history.dim_host(self.fact_listing_snapshot)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return history.dim_listing(self.fact_listing_snapshot)

    def tables(self) -> dict[str, DataFrame]:
        """The silver, gold and history tables by name."""
        return {
            "silver_listings": self.silver_listings,
            "silver_calendar": self.silver_calendar,
            "dim_date": self.dim_date,
            "dim_neighbourhood": self.dim_neighbourhood,
            "fact_listing_snapshot": self.fact_listing_snapshot,
            "fact_calendar_availability": self.fact_calendar_availability,
            "dim_listing_current": self.dim_listing_current,
            "dim_host_current": self.dim_host_current,
            "dim_host": self.dim_host,
            "dim_listing": self.dim_listing,
        }

    def table_counts(self) -> DataFrame:
        return profile.table_counts(self.tables())

    def snapshot_counts(self) -> DataFrame:
        from quartermart.plans.quality import RAW_SNAPSHOT, SILVER_SNAPSHOT, snapshot_counts

        return snapshot_counts(
            {
                "bronze_listings": (self.raw.listings, RAW_SNAPSHOT),
                "bronze_calendar": (self.raw.calendar, RAW_SNAPSHOT),
                "silver_listings": (self.silver_listings, SILVER_SNAPSHOT),
                "silver_calendar": (self.silver_calendar, SILVER_SNAPSHOT),
                "fact_listing_snapshot": (self.fact_listing_snapshot, SILVER_SNAPSHOT),
                "fact_calendar_availability": (self.fact_calendar_availability, SILVER_SNAPSHOT),
            }
        )


# Storage layout of the written mart: table name -> partition columns.
LAYOUT: dict[str, tuple[str, ...]] = {
    "silver_listings": ("city", "quarter_label"),
    "silver_calendar": ("city", "quarter_label"),
    "dim_date": (),
    "dim_neighbourhood": (),
    "fact_listing_snapshot": ("city",),
    "fact_calendar_availability": ("city", "quarter_label"),
    "dim_listing_current": (),
    "dim_host_current": (),
    "dim_host": (),
    "dim_listing": (),
}

# Clustered copies: source table -> (copy name, cluster column).
CLUSTERED: dict[str, tuple[str, str]] = {
    "fact_calendar_availability": ("fact_calendar_availability_clustered", "listing_id"),
    "dim_listing": ("dim_listing_clustered", "listing_id"),
    "fact_listing_snapshot": ("fact_listing_snapshot_clustered", "neighbourhood_key"),
}


def write_layer(df: DataFrame, out_root: str, name: str, gathered: bool = False) -> DataFrame:
    """Replace one stored table, then return a scan of what was written (cutting lineage).

    The scan uses the plan's schema, so partition columns keep their declared types and
    their place in the column order. Rows read from a table with the same partitions are ``gathered``
    by them already and are not shuffled again.
    """
    path = f"{out_root}/{name}"
    by = LAYOUT.get(name, ())
    if by and gathered:
        with side_by_side(df.sparkSession):
            write_partitioned(df, path, by, rebalance=False)
    elif by:
        write_partitioned(df, path, by)
    else:
        write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def cluster_tables(spark: SparkSession, out_root: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Write clustered copies next to their sources and check each copy holds the same rows.

    Returns one row per source table: its name, the copy's row count and whether the copy
    holds the same multiset of rows.
    """
    rows = []
    for name, (copy_name, by) in CLUSTERED.items():
        src = sources[name]
        path = f"{out_root}/{copy_name}"
        part = LAYOUT.get(name, ())
        write_partitioned(clustered(src, by, part), path, part, rebalance=False) if part else write_table(clustered(src, by), path)
        copy = read_table(spark, path, src.schema)
        rows.append((name, copy.count(), same_rows(src, copy, "date_key" if "date_key" in src.columns else None)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same_rows boolean")


BASE_VIEWS = {
    "vw_fact_listing_snapshot": "fact_listing_snapshot",
    "vw_fact_calendar_availability": "fact_calendar_availability",
    "vw_dim_host": "dim_host",
    "vw_dim_listing": "dim_listing",
    "vw_dim_neighbourhood": "dim_neighbourhood",
    "vw_dim_date": "dim_date",
}


def _schema_of(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns.items()])


def declared_schemas() -> dict[str, T.StructType]:
    s, i, l, d, b, dt = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType()
    return {
        "fact_listing_snapshot": _schema_of(
            {
                "listing_id": s, "host_id": s, "neighbourhood_key": l, "room_type": s, "accommodates": i,
                "bedrooms": i, "price": d, "number_of_reviews": i, "has_reviews": b, "review_scores_rating": d,
                "host_is_superhost": b, "host_listings_count": i, "city": s, "quarter_label": s,
            }
        ),
        "fact_calendar_availability": _schema_of(
            {
                "listing_id": s, "date_key": i, "available": b, "has_valid_availability": b, "minimum_nights": i,
                "maximum_nights": i, "has_nights_anomaly": b, "city": s, "quarter_label": s,
            }
        ),
        "dim_host": _schema_of(
            {
                "host_id": s, "city": s, "host_is_superhost": b, "host_listings_count": i,
                "effective_start_quarter": s, "effective_end_quarter": s, "is_current": b,
            }
        ),
        "dim_listing": _schema_of(
            {
                "listing_id": s, "city": s, "neighbourhood_key": l, "room_type": s, "accommodates": i, "bedrooms": i,
                "effective_start_quarter": s, "effective_end_quarter": s, "is_current": b,
            }
        ),
        "dim_neighbourhood": _schema_of(
            {"neighbourhood_name": s, "neighbourhood_group": s, "city": s, "neighbourhood_key": l}
        ),
        "dim_date": _schema_of(
            {"date": dt, "date_key": i, "year": i, "month": i, "day": i, "day_of_week": s, "is_weekend": b, "quarter": i}
        ),
    }


def register_views(tables: dict[str, DataFrame], manifest: DataFrame | None = None) -> dict[str, DataFrame]:
    """Register the six typed base views and the question views stacked on them.

    With ``manifest``, the views that need the expected snapshots are registered as well, and with
    silver tables among ``tables`` those about listings that come, go or match nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    schemas = declared_schemas()
    views = {v: typed_view(tables[t], v, schemas[t]) for v, t in BASE_VIEWS.items()}
    fact, cal = spark.table("vw_fact_listing_snapshot"), spark.table("vw_fact_calendar_availability")
    host, listing, nb = spark.table("vw_dim_host"), spark.table("vw_dim_listing"), spark.table("vw_dim_neighbourhood")
    by_nb = questions.avg_price_by_neighbourhood(fact, nb)
    stacked = {
        "vw_avg_price_by_neighbourhood": by_nb,
        "vw_superhost_status_changes": history.superhost_status_changes(host),
        "vw_occupancy_rate_by_city": questions.occupancy_rate_by_city(cal),
        "vw_room_type_mix_by_city": questions.room_type_mix_by_city(fact),
        "vw_top_neighbourhoods_by_listing_count": questions.top_neighbourhoods_by_listing_count(fact, nb),
        "vw_city_comparison_summary": questions.city_comparison_summary(fact),
        "vw_room_type_mix_by_neighbourhood": questions.room_type_mix_by_neighbourhood(fact, nb),
        "vw_occupancy_by_neighbourhood": questions.occupancy_by_neighbourhood(cal, fact, nb),
        "vw_weekend_occupancy": questions.weekend_occupancy(cal),
        "vw_monthly_occupancy": questions.monthly_occupancy(cal),
        "vw_price_change_by_neighbourhood": questions.price_change_by_neighbourhood(by_nb),
        "vw_host_concentration": questions.host_concentration(fact),
        "vw_approx_price_quantiles": questions.approx_price_quantiles(fact),
        "vw_approx_distinct_hosts": questions.approx_distinct_hosts(fact),
        "vw_host_status_as_of": history.host_status_as_of(fact, host),
        "vw_listing_room_type_changes": history.listing_room_type_changes(listing),
        "vw_lost_superhost": history.lost_superhost(host),
        "vw_gained_superhost": history.gained_superhost(host),
    }
    snapshots = cal.select("city", "quarter_label").distinct()
    stacked |= {
        "vw_booked_spells": demand.booked_spells(cal),
        "vw_bookings_between_snapshots": demand.bookings_between_snapshots(cal, snapshots),
        "vw_booked_value_by_neighbourhood": demand.booked_value_by_neighbourhood(cal, fact, nb),
        "vw_listing_churn_by_quarter": questions.listing_churn_by_quarter(fact),
    }
    if "silver_listings" in tables:
        stacked["vw_unmatched_neighbourhoods"] = questions.unmatched_neighbourhoods(tables["silver_listings"], nb)
        stacked["vw_orphan_calendar_listings"] = questions.orphan_calendar_listings(tables["silver_calendar"], tables["silver_listings"])
    if manifest is not None:
        stacked["vw_forward_occupancy"] = questions.forward_occupancy(cal, manifest)
        stacked["vw_listing_lifespans"] = questions.listing_lifespans(fact, manifest)
    for name, df in stacked.items():
        df.createOrReplaceTempView(name)
    return {**views, **stacked}


def view_schemas(spark: SparkSession, names) -> DataFrame:
    """One row per view column: view, 1-based ordinal, column name and Spark type name."""
    rows = []
    for v in names:
        for i, f in enumerate(spark.table(v).schema.fields, start=1):
            rows.append((v, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "view_name string, ordinal int, column_name string, data_type string")


def write_mart(mart: Mart, out_root: str) -> dict[str, DataFrame]:
    """Write silver, gold and history in dependency order; each layer is read back before the next.

    Reading each written layer back cuts the lineage, so a lost executor recomputes from
    stored tables rather than from the raw input.
    """
    written: dict[str, DataFrame] = {}
    written["silver_listings"] = write_layer(mart.silver_listings, out_root, "silver_listings")
    written["silver_calendar"] = write_layer(mart.silver_calendar, out_root, "silver_calendar")
    sl, sc = written["silver_listings"], written["silver_calendar"]
    written["dim_neighbourhood"] = write_layer(mart.dim_neighbourhood, out_root, "dim_neighbourhood")
    written["dim_date"] = write_layer(gold.dim_date(sc), out_root, "dim_date")
    written["fact_listing_snapshot"] = write_layer(
        gold.fact_listing_snapshot(sl, written["dim_neighbourhood"]), out_root, "fact_listing_snapshot"
    )
    written["fact_calendar_availability"] = write_layer(gold.fact_calendar_availability(sc), out_root, "fact_calendar_availability", gathered=True)
    written["dim_listing_current"] = write_layer(gold.dim_listing_current(sl), out_root, "dim_listing_current")
    written["dim_host_current"] = write_layer(gold.dim_host_current(sl), out_root, "dim_host_current")
    fact = written["fact_listing_snapshot"]
    written["dim_host"] = write_layer(history.dim_host(fact), out_root, "dim_host")
    written["dim_listing"] = write_layer(history.dim_listing(fact), out_root, "dim_listing")
    return written



class StoredMart(Mart):
    """The tables of a mart written by ``write_mart`` (or ``refresh_mart``), read back by path.

    Questions then scan stored Parquet - with partition pruning on city and label - instead
    of recomputing silver and gold from the raw snapshots.
    """

    def __init__(self, spark: SparkSession, out_root: str, manifest: DataFrame | None = None):
        self.spark, self.out_root = spark, out_root.rstrip("/")
        self.raw = RawSnapshots(None, None, None, manifest)
        schemas = declared_schemas()
        for name in LAYOUT:
            schema = schemas.get(name) or _SILVER_SCHEMAS.get(name)
            path = f"{self.out_root}/{name}"
            self.__dict__[name] = read_table(spark, path, schema) if schema is not None else read_table(spark, path)

    @cached_property
    def calendar_day_status(self) -> DataFrame:
        return self.fact_calendar_availability.select(
            "listing_id", "date_key", "available", "has_valid_availability", "city", "quarter_label"
        )


_SILVER_SCHEMAS = {"silver_listings": silver.SILVER_LISTINGS_SCHEMA, "silver_calendar": silver.SILVER_CALENDAR_SCHEMA}

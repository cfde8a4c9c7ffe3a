"""Build the site master: one record per car park with its capacity, coordinates and address."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lag,
    lead,
    lit,
    nullifzero,
    split,
    struct,
    to_date,
    when,
    zeroifnull,
)

from lotwise.functions.geo import great_circle_km
from lotwise.functions.parsing import decimal_number
from lotwise.operators.areas import assign_area
from lotwise.operators.geocoding import assign_postal_code
from lotwise.operators.ordering import first_per_key
from lotwise.operators.projection import fill_coordinates, svy21_to_wgs84
from lotwise.operators.readings import (
    PLAUSIBLE_MAX_LOTS,
    is_car_reading,
    reading_agency,
)
from lotwise.operators.tariffs import is_car_tariff

DESCRIPTION_COLUMNS = ("carpark_id", "development", "location", "agency", "source")
MASTER_COLUMNS = (
    "carpark_id",
    "area",
    "address",
    "postal_code",
    "latitude",
    "longitude",
    "x_coordinate",
    "y_coordinate",
    "total_lots",
    "agency",
    "dataset",
    "update_datetime",
)

_REGISTRY_COLUMN_MAPPING = {
    "car_park_no": "carpark_id",
    "x_coord": "x_coordinate",
    "y_coord": "y_coordinate",
}


def compute_site_capacity(
    availability: DataFrame, by: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Compute capacity as the maximum ``total_lots``, or the maximum ``available_lots`` if that is 0.

    By default, returns one row per distinct site description in the feeds. Supports streaming input.
    """
    is_imputed = col("reported_lots") == 0
    return (
        availability.filter(is_car_reading() & col("carpark_id").isNotNull())
        .withColumn("agency", reading_agency())
        .groupBy(*by)
        .agg(
            F.max(zeroifnull("available_lots")).alias("max_available"),
            F.max(zeroifnull("total_lots")).alias("reported_lots"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select(
            *by,
            "max_available",
            coalesce(nullifzero("reported_lots"), "max_available").alias("total_lots"),
            is_imputed.alias("imputed"),
            "first_seen",
            "last_seen",
        )
    )


def audit_capacity(
    capacity: DataFrame, overrides: DataFrame, max_lots: int = PLAUSIBLE_MAX_LOTS
) -> DataFrame:
    """Return car parks whose capacity is zero or above ``max_lots``, with any manual override."""
    total_lots = col("total_lots")
    finding = when(total_lots == 0, "zero").when(total_lots > max_lots, "over_limit")
    corrections = overrides.select(
        "carpark_id", col("total_lots").alias("override_lots")
    )
    return (
        capacity.filter(finding.isNotNull())
        .groupBy("carpark_id", "source", finding.alias("finding"))
        .agg(count("*").alias("variants"), F.max("total_lots").alias("total_lots"))
        .join(corrections, "carpark_id", "left")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return keys with multiple rows. One variant means exact duplicates; more means a conflict."""
    return (
        df.groupBy(key, *attribute_cols)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("occurrences"), count("*").alias("variants"))
        .filter("occurrences > 1")
    )


def find_hdb_duplicate_keys(hdb_registry: DataFrame) -> DataFrame:
    """Return duplicate car park IDs in the HDB registry."""
    return find_duplicate_keys(
        hdb_registry.withColumnsRenamed(_REGISTRY_COLUMN_MAPPING),
        "carpark_id",
        ["address", "x_coordinate", "y_coordinate"],
    )


def union_registries(hdb_registry: DataFrame, lta_registry: DataFrame) -> DataFrame:
    """Union both registries in WGS84 coordinates, tagging each row with its source ``registry``."""
    columns = ["carpark_id", "name", "latitude", "longitude"]
    hdb = svy21_to_wgs84(
        hdb_registry.withColumnsRenamed({**_REGISTRY_COLUMN_MAPPING, "address": "name"})
    )
    return hdb.select(*columns, lit("hdb").alias("registry")).unionByName(
        lta_registry.select(*columns, lit("lta").alias("registry"))
    )


def upsert_registry(hdb_registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert records into the registry by ``car_park_no``, skipping updates that contain nulls."""
    complete_updates = updates.dropna()
    return hdb_registry.join(complete_updates, "car_park_no", "left_anti").unionByName(
        complete_updates
    )


def dedup_by_priority(capacity: DataFrame) -> DataFrame:
    """Deduplicate by car park, preferring HDB's own feed and then the largest capacity."""
    is_hdb_record = col("agency").eqNullSafe("HDB") & (col("source") == "hdb")
    sort_order = [
        is_hdb_record.desc(),
        desc("total_lots"),
        *map(asc_nulls_last, DESCRIPTION_COLUMNS[1:]),
    ]
    return first_per_key(capacity, ["carpark_id"], sort_order)


def split_location(sites: DataFrame) -> DataFrame:
    """Parse the space-delimited ``location`` into ``latitude`` and ``longitude``."""
    parts = split("location", " ")
    return sites.withColumns(
        {
            "latitude": decimal_number(get(parts, 0)),
            "longitude": decimal_number(get(parts, 1)),
        }
    )


def enrich_from_registry(sites: DataFrame, hdb_registry: DataFrame) -> DataFrame:
    """Add SVY21 coordinates and fill missing addresses from the HDB registry."""
    sort_order = [asc_nulls_last(name) for name in ("address", "x_coord", "y_coord")]
    registry_lookup = first_per_key(
        hdb_registry, ["car_park_no"], sort_order
    ).withColumnsRenamed({**_REGISTRY_COLUMN_MAPPING, "address": "registry_address"})
    return (
        sites.join(registry_lookup, "carpark_id", "left")
        .withColumn("address", coalesce("address", "registry_address"))
        .drop("registry_address")
    )


def apply_overrides(df: DataFrame, overrides: DataFrame, join_key: str) -> DataFrame:
    """Overwrite same-named columns with non-null values from ``overrides``, matched on ``join_key``."""
    override_cols = [name for name in overrides.columns if name != join_key]
    corrections = overrides.select(join_key, struct(*override_cols).alias("_override"))
    return (
        df.join(corrections, join_key, "left")
        .withColumns(
            {name: coalesce(col("_override")[name], name) for name in override_cols}
        )
        .select(*df.columns)
    )


def merge_site_sources(
    capacity: DataFrame, hdb_registry: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Merge feed data, the registry and manual overrides into one record per reporting car park."""
    feed_sites = split_location(dedup_by_priority(capacity)).withColumnsRenamed(
        {"development": "address", "source": "dataset"}
    )
    merged = apply_overrides(
        enrich_from_registry(feed_sites, hdb_registry), overrides, "carpark_id"
    )
    return merged.select(*(name for name in MASTER_COLUMNS if name in merged.columns))


def get_complete_sites(merged_sites: DataFrame) -> DataFrame:
    """Keep sites with an address and coordinates, and populate both coordinate systems."""
    has_coordinates = (
        "latitude IS NOT NULL AND longitude IS NOT NULL "
        "OR x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL"
    )
    return fill_coordinates(
        merged_sites.dropna(subset="address").filter(has_coordinates)
    )


def site_master(
    sites: DataFrame, gazetteer: DataFrame, polygons: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the site master from ``get_complete_sites`` output, adding postal code, area and run time."""
    enriched = assign_area(assign_postal_code(sites, gazetteer), polygons)
    run_timestamp = lit(run_time.strftime("%d/%m/%Y %H:%M:%S"))
    return enriched.withColumn("update_datetime", run_timestamp).select(*MASTER_COLUMNS)


def diff_sites(
    old_sites: DataFrame, new_sites: DataFrame, move_threshold_km: float = 0.1
) -> DataFrame:
    """Compare two site lists for additions, removals and capacity, agency or location changes."""
    attributes = struct("total_lots", "agency", "latitude", "longitude")
    joined = old_sites.select("carpark_id", attributes.alias("old")).join(
        new_sites.select("carpark_id", attributes.alias("new")), "carpark_id", "full"
    )
    old, new = col("old"), col("new")
    presence = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("both")
    )
    agency_changed = ~old["agency"].eqNullSafe(new["agency"])
    distance_km = great_circle_km(
        old["latitude"], old["longitude"], new["latitude"], new["longitude"]
    )
    return joined.select(
        "carpark_id",
        presence.alias("presence"),
        old["total_lots"].alias("old_lots"),
        new["total_lots"].alias("new_lots"),
        when(presence == "both", agency_changed).alias("agency_changed"),
        (distance_km > move_threshold_km).alias("moved"),
    )


def description_periods(availability: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, location and capacity per car park and feed.

    Each day uses its most frequent description, with ties broken by recency, so a single corrupt
    reading does not register as a change. ``valid_until`` is the first day of the next period, or
    null for the current one.
    """
    site_keys = ["carpark_id", "source"]
    tracked_cols = ["development", "location", "total_lots"]
    daily_descriptions = (
        availability.filter(is_car_reading() & col("carpark_id").isNotNull())
        .groupBy(*site_keys, to_date("timestamp").alias("valid_from"), *tracked_cols)
        .agg(count("*").alias("readings"), F.max("timestamp").alias("last_seen"))
    )
    sort_order = [
        desc("readings"),
        desc("last_seen"),
        *map(asc_nulls_last, tracked_cols),
    ]
    site_window = Window.partitionBy(*site_keys).orderBy("valid_from")
    description = struct(*tracked_cols)
    return (
        first_per_key(daily_descriptions, [*site_keys, "valid_from"], sort_order)
        .withColumn(
            "unchanged", description.eqNullSafe(lag(description).over(site_window))
        )
        .filter("NOT unchanged")
        .withColumn("valid_until", lead("valid_from").over(site_window))
        .select(*site_keys, "valid_from", "valid_until", *tracked_cols)
    )


def site_coverage(
    sites: DataFrame, availability: DataFrame, tariffs: DataFrame, stays: DataFrame
) -> DataFrame:
    """Report listing status and reading, tariff and stay counts for each car park ID in any input."""
    car_reading_time = when(is_car_reading(), col("timestamp"))
    site_tariffs = tariffs.withColumnRenamed("carpark_code", "carpark_id")
    source_dfs = [
        sites.select("carpark_id", col("area").isNotNull().alias("in_area")),
        availability.select("carpark_id", car_reading_time.alias("read")),
        site_tariffs.select("carpark_id", is_car_tariff().alias("for_cars")),
        stays.select("carpark_id", "stay_id"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .dropna(subset="carpark_id")
        .groupBy("carpark_id")
        .agg(
            (count("in_area") > 0).alias("listed"),
            (count_if("in_area") > 0).alias("has_area"),
            count("read").alias("car_readings"),
            F.max("read").alias("last_reading"),
            count_if("for_cars").alias("car_tariffs"),
            count("stay_id").alias("stay_count"),
        )
    )

"""Jobs that build and audit the car park site master."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from lotwise.operators import areas, sites
from lotwise.operators.projection import wgs84_to_svy21
from lotwise.sources.csv_files import write_csv
from lotwise.sources.outputs import Output
from lotwise.sources.tables import read_table, read_tables
from lotwise.workspace import materialize

DEFAULT_RUN_TIME = datetime(2025, 4, 21, 6)


def site_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car park's capacity from its history."""
    capacity = sites.compute_site_capacity(read_table(spark, data_dir, "availability"))
    return capacity.drop("first_seen", "last_seen")


def audit_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List car parks whose estimated capacity is zero or implausibly large."""
    availability, overrides = read_tables(
        spark, data_dir, "availability", "site_overrides"
    )
    return sites.audit_capacity(sites.compute_site_capacity(availability), overrides)


def find_registry_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in each registry, distinguishing exact duplicates from conflicts."""
    hdb, lta = read_tables(spark, data_dir, "hdb_registry", "lta_registry")
    hdb_duplicates = sites.find_hdb_duplicate_keys(hdb)
    lta_duplicates = sites.find_duplicate_keys(
        lta, "carpark_id", ["name", "latitude", "longitude"]
    )
    return hdb_duplicates.select(lit("hdb").alias("registry"), "*").unionByName(
        lta_duplicates.select(lit("lta").alias("registry"), "*")
    )


def union_registries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Union both registries with latitude/longitude coordinates and write the result as CSV."""
    combined = sites.union_registries(
        *read_tables(spark, data_dir, "hdb_registry", "lta_registry")
    )
    write_csv(combined, Output(spark, output).path("registries_csv"))
    return combined


def merge_site_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds, registry and manual overrides into one record per car park."""
    availability, registry, overrides = read_tables(
        spark, data_dir, "availability", "hdb_registry", "site_overrides"
    )
    return sites.merge_site_sources(
        sites.compute_site_capacity(availability), registry, overrides
    )


def publish_site_master(
    availability: DataFrame,
    registry: DataFrame,
    data_dir: str,
    out: Output,
    run_time: datetime,
) -> DataFrame:
    """Build the site master from the given history and registry, and write it with its reports."""
    overrides, gazetteer, planning_areas = read_tables(
        availability.sparkSession,
        data_dir,
        "site_overrides",
        "gazetteer",
        "planning_areas",
    )
    capacity = materialize(sites.compute_site_capacity(availability), "capacity")
    findings = sites.audit_capacity(capacity, overrides)
    out.report(
        "zero_capacities", capacity.agg(count_if(col("total_lots") == 0).alias("count"))
    )
    out.report("capacity_findings", findings)
    out.report("repeated_registry_ids", sites.find_hdb_duplicate_keys(registry))
    complete_sites = sites.get_complete_sites(
        sites.merge_site_sources(capacity, registry, overrides)
    )
    polygons = areas.parse_area_polygons(planning_areas)
    site_master = out.table(
        "site_master",
        sites.site_master(
            materialize(complete_sites, "sites"), gazetteer, polygons, run_time
        ),
    )
    write_csv(site_master, out.path("site_master_csv"))
    return site_master


def build_site_master(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the site master: one row per car park with its coordinates, capacity and address."""
    availability, registry = read_tables(
        spark, data_dir, "availability", "hdb_registry"
    )
    return publish_site_master(
        availability, registry, data_dir, Output(spark, output), run_time
    )


def diff_site_master(
    spark: SparkSession, data_dir: str, *, moved_km: float = 0.1
) -> DataFrame:
    """Compare a rebuilt site master with the current ``carparks`` table it would replace."""
    rebuilt_sites = sites.get_complete_sites(merge_site_sources(spark, data_dir))
    return sites.diff_sites(
        read_table(spark, data_dir, "carparks"), rebuilt_sites, moved_km
    )


def build_site_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each car park's name, location and capacity history, which the site master omits."""
    return sites.description_periods(read_table(spark, data_dir, "availability"))


def audit_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which car parks are missing a listing, history or tariff."""
    tables = read_tables(
        spark, data_dir, "carparks", "availability", "tariffs", "stays"
    )
    return sites.site_coverage(*tables)


def _load_gazetteer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return gazetteer.select(
        "search_value", "hit_rank", "latitude", "longitude"
    ).distinct()


def project_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each gazetteer point from WGS84 to the SVY21 national grid, in metres."""
    return wgs84_to_svy21(_load_gazetteer_points(spark, data_dir))


def parse_area_polygons(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the planning areas into polygons, and report areas with no usable polygon."""
    planning_areas = read_table(spark, data_dir, "planning_areas")
    polygons = areas.parse_area_polygons(planning_areas).drop("rings")
    unusable_areas = planning_areas.join(polygons, "area_order", "left_anti")
    Output(spark, output).report("unusable_areas", unusable_areas)
    return polygons


def assign_planning_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gazetteer point to the planning area that contains it."""
    polygons = areas.parse_area_polygons(read_table(spark, data_dir, "planning_areas"))
    points_with_area = areas.assign_area(
        _load_gazetteer_points(spark, data_dir), polygons
    )
    return points_with_area.select("search_value", "hit_rank", "area_order", "area")

"""Monitoring reports for the feeds and the availability history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import monitoring
from lotwise.operators.joins import repartition_by_keys
from lotwise.operators.readings import get_latest_valid_per_hour
from lotwise.sources.outputs import Output
from lotwise.sources.tables import append_new_rows, read_table, read_tables


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each feed's hourly poll schedule and flag the polls that need a backfill."""
    return monitoring.plan_backfill(read_table(spark, data_dir, "availability"))


def profile_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history's time range, row count and car park count, per feed and overall."""
    return monitoring.profile_time_range(read_table(spark, data_dir, "availability"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive hours in which a car park is missing from a feed."""
    return monitoring.reading_gaps(read_table(spark, data_dir, "availability"))


def mirrored_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how well the two feeds agree on the car parks that both report."""
    return monitoring.mirrored_feed_agreement(
        read_table(spark, data_dir, "availability")
    )


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    stale_after_seconds: int = monitoring.POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Measure the age of each sensor's value at poll time to detect stuck sensors."""
    availability = read_table(spark, data_dir, "availability")
    return monitoring.feed_freshness(availability, stale_after_seconds)


def stuck_counts(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """Find runs of unchanged counts, the only sign of a stuck sensor in the LTA feed."""
    availability = read_table(spark, data_dir, "availability")
    hourly = repartition_by_keys(
        get_latest_valid_per_hour(availability), "carpark_id", sized_as=availability
    )
    return monitoring.stuck_counts(hourly, min_hours)


def area_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report car park occupancy by area, day of week and hour."""
    availability, sites = read_tables(spark, data_dir, "availability", "carparks")
    return monitoring.area_occupancy_profile(
        get_latest_valid_per_hour(availability), sites
    )


def approx_lot_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (10, 250, 500, 750, 990, 999),
) -> DataFrame:
    """Estimate lot count quantiles per feed and lot type, to help set the outlier threshold."""
    return monitoring.lot_quantiles(
        read_table(spark, data_dir, "availability"), permilles
    )


def approx_distinct_sites(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct car parks per feed.

    Daily sketches are persisted in ``output``, so later runs only need the new readings.
    Late-arriving readings are merged into their day, and reprocessing a day with the same
    readings is idempotent.
    """
    sketches = monitoring.daily_site_sketches(
        read_table(spark, data_dir, "availability")
    )
    path = Output(spark, output).path("site_sketches")
    all_sketches = append_new_rows(
        sketches, path, ["source", "reading_date", "load"], ["reading_date"]
    )
    return monitoring.distinct_site_estimates(all_sketches)

"""Jobs for preparing and validating tariffs and pricing stays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.functions.clock import DEFAULT_HOLIDAYS
from lotwise.operators import pricing, rate_feed, tariffs
from lotwise.operators.joins import lookup_join
from lotwise.plans.inputs import load_tariff_slots
from lotwise.sources.outputs import Output
from lotwise.sources.snapshots import load_delivered_snapshots
from lotwise.sources.tables import read_table, read_tables
from lotwise.workspace import materialize


def normalize_tariffs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the rate sheet into typed time slots for cars and report invalid rows."""
    rate_sheet = read_table(spark, data_dir, "tariffs")
    Output(spark, output).report(
        "unreadable_tariffs", tariffs.find_invalid_tariffs(rate_sheet)
    )
    return tariffs.normalize_tariffs(rate_sheet)


def build_weekly_tariff_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode slots by applicable day of week, splitting overnight slots at midnight."""
    slots = tariffs.normalize_tariffs(read_table(spark, data_dir, "tariffs"))
    return tariffs.split_overnight_slots(tariffs.explode_slots_by_day(slots)).select(
        "tariff_id",
        "day_of_week",
        "piece",
        "carpark_code",
        "source_sys",
        "start_second",
        "end_second",
        "rate",
        "unit_minutes",
    )


def audit_tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tariff gaps and overlaps in minutes, per car park and day of week."""
    return tariffs.compute_tariff_coverage(load_tariff_slots(spark, data_dir))


def build_tariffs_from_rate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
    unit_minutes: int = 30,
    first_id: int = 1,
) -> DataFrame:
    """Build rate sheet rows from each car park's latest charge in the URA rate documents."""
    out = Output(spark, output)
    snapshots = load_delivered_snapshots(spark, data_dir, documents)
    charges = materialize(tariffs.parse_published_charges(snapshots), "charges")
    out.report("unreadable_charges", charges.filter("code IS NULL OR rate IS NULL"))
    return out.table(
        "tariffs", tariffs.build_tariffs_from_charges(charges, unit_minutes, first_id)
    )


def update_tariff_sheet(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the rate sheet with the latest published URA rates and return a per-slot diff."""
    out = Output(spark, output)
    rate_sheet, documents = read_tables(spark, data_dir, "tariffs", "rate_documents")
    published_rates = rate_feed.parse_published_rates(documents)
    out.report("unusable_rates", published_rates.dropna(subset="reason"))
    latest_rates = rate_feed.get_latest_rates(published_rates)
    out.table("tariffs", rate_feed.update_rate_sheet(rate_sheet, latest_rates))
    return rate_feed.diff_rates(rate_sheet, latest_rates)


def price_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every one-hour stay under the legacy rules of its car park's agency."""
    stays = read_table(spark, data_dir, "stays")
    priced_stays = pricing.price_stays(stays, load_tariff_slots(spark, data_dir))
    return priced_stays.select(
        "stay_id", "carpark_id", "rounded_start", "source_sys", "rate"
    )


def _price_stays_for_system(
    spark: SparkSession, data_dir: str, system: str
) -> DataFrame:
    slots = load_tariff_slots(spark, data_dir).filter(col("source_sys") == system)
    carpark_ids = slots.select(col("carpark_code").alias("carpark_id")).distinct()
    stays = lookup_join(
        read_table(spark, data_dir, "stays"), carpark_ids, "carpark_id", "left_semi"
    )
    return pricing.price_stays(stays, slots).select(
        "stay_id", "carpark_id", "rate", "rule"
    )


def price_lta_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price stays at LTA car parks using rounded-up billing units and entry fees."""
    return _price_stays_for_system(spark, data_dir, "lta").drop("rule")


def price_ura_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price stays at URA car parks: pro rata within one slot, else by rounded-up billing units."""
    return _price_stays_for_system(spark, data_dir, "ura").drop("rule")


def price_hdb_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price stays at HDB car parks and include the pricing rule applied to each."""
    return _price_stays_for_system(spark, data_dir, "hdb")


def price_stays_exact(
    spark: SparkSession, data_dir: str, *, holidays: Sequence[date] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Price every one-hour stay by its exact overlap with each slot."""
    stays = read_table(spark, data_dir, "stays")
    priced_stays = pricing.price_stays_exact(
        stays, load_tariff_slots(spark, data_dir), holidays=holidays
    )
    return priced_stays.select("stay_id", "rate", "rate_status")


def compare_pricing_modes(
    spark: SparkSession, data_dir: str, *, holidays: Sequence[date] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Compare legacy and exact prices by agency and hour."""
    stays = read_table(spark, data_dir, "stays")
    return pricing.compare_price_modes(
        stays, load_tariff_slots(spark, data_dir), holidays
    )


def weekly_price_grid(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a serving table of every listed car park's price for each half hour of the week."""
    sites = read_table(spark, data_dir, "carparks")
    grid = pricing.weekly_price_grid(sites, load_tariff_slots(spark, data_dir))
    return Output(spark, output).table("weekly_price_grid", grid)

"""Data cleaning and feature engineering jobs for historical readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, minute

from lotwise.functions.clock import DEFAULT_HOLIDAYS
from lotwise.models.evaluation import metrics_by_site_and_total
from lotwise.operators import encoding, features, readings, splitting
from lotwise.operators.features import LAG_ROWS, LAGGED, ONE_HOT
from lotwise.operators.holidays import count_rows_in_uncovered_years, with_holidays
from lotwise.operators.joins import lookup_join
from lotwise.operators.monitoring import time_range
from lotwise.operators.readings import TRAINING_MAX_LOTS
from lotwise.plans.inputs import load_history_and_sites
from lotwise.sources.outputs import Output
from lotwise.sources.tables import read_calendar, read_table, table_path

_READING_KEY_COLUMNS = ("carpark_id", "seq", "timestamp")


def clean_readings(
    spark: SparkSession, data_dir: str, *, max_lots: int = TRAINING_MAX_LOTS
) -> DataFrame:
    """Return valid car readings for training, enriched with site area and capacity."""
    return readings.clean_readings(*load_history_and_sites(spark, data_dir), max_lots)


def summarize_cleaning_outcomes(
    spark: SparkSession, data_dir: str, *, max_lots: int = TRAINING_MAX_LOTS
) -> DataFrame:
    """Count how many readings each cleaning rule removes, per feed and day."""
    return readings.cleaning_funnel(*load_history_and_sites(spark, data_dir), max_lots)


def build_calendar_features(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Add calendar and public holiday features to the cleaned readings.

    ``calendar`` is the path of a Parquet table to use instead of ``public_holidays``. Years that
    have readings but are missing from the calendar are reported.
    """
    holidays = read_calendar(spark, calendar or table_path(data_dir, "public_holidays"))
    calendar_df = features.calendar_features(
        readings.with_reading_date(clean_readings(spark, data_dir))
    )
    features_df = with_holidays(calendar_df, holidays)
    Output(spark, output).report(
        "uncovered_years", count_rows_in_uncovered_years(features_df)
    )
    return features_df.select(
        "carpark_id",
        "timestamp",
        "available_lots",
        "reading_date",
        "hour",
        minute("timestamp").alias("minute"),
        "day_of_week",
        "is_weekend",
        "is_holiday",
        "holiday_name",
        "year_covered",
    )


def row_lag_features(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Add row-based lag features to the cleaned readings, dropping each car park's first 24 rows."""
    lagged = features.row_lag_features(clean_readings(spark, data_dir), lags)
    return lagged.filter(col("seq") > LAG_ROWS).select(
        *_READING_KEY_COLUMNS, "available_lots", *(f"lag_{offset}" for offset in lags)
    )


def fit_label_encoding(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit area, agency and car park label encodings on cleaned readings and save the vocabulary."""
    vocabulary = encoding.fit_label_encoding(clean_readings(spark, data_dir))
    return Output(spark, output).table("vocabulary", vocabulary.labels)


def chronological_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned readings as fit, validation and test splits, and summarize each split."""
    split = splitting.split_chronologically(
        clean_readings(spark, data_dir),
        ["carpark_id", "available_lots"],
        validation=True,
    )
    return (
        Output(spark, output)
        .table("split_readings", split.rows)
        .groupBy("split")
        .agg(
            count("*").alias("readings"),
            count_distinct("carpark_id").alias("sites"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("available_lots").alias("available_sum"),
        )
    )


def approx_split_cutoffs(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (64, 80)
) -> DataFrame:
    """Estimate the fit/validation/test cutoff timestamps for the cleaned readings."""
    return splitting.approx_split_cutoffs(clean_readings(spark, data_dir), percents)


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holidays: Sequence[date] = DEFAULT_HOLIDAYS,
) -> DataFrame:
    """Build a chronologically split training set with lag and label-encoded features."""
    training_set = features.build_training_set(
        *load_history_and_sites(spark, data_dir), LAGGED, holidays
    )
    Output(spark, output).report("time_range", time_range(training_set.readings))
    return training_set.rows.select(
        *_READING_KEY_COLUMNS, *LAGGED.columns, "available_lots", "split"
    )


def build_hour_lag_training_set(
    spark: SparkSession, data_dir: str, *, holidays: Sequence[date] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Build a training set with the 24-hour lag used in serving instead of a 24-row lag."""
    spec = features.HOUR_LAGGED
    training_set = features.build_training_set(
        *load_history_and_sites(spark, data_dir), spec, holidays
    )
    return training_set.rows.select(
        *_READING_KEY_COLUMNS, *spec.columns, "available_lots", "split"
    )


def build_one_hot_training_set(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the serving model's training set and write it with sparse feature vectors."""
    training_set = features.build_training_set(
        *load_history_and_sites(spark, data_dir), ONE_HOT
    )
    site_count = training_set.vocabulary.sizes["carpark_id"]
    assembled = encoding.assemble_features(
        training_set.rows, ONE_HOT.columns, site_count
    ).select(
        *_READING_KEY_COLUMNS,
        *ONE_HOT.columns,
        col("carpark_encoded").alias("site_index"),
        lit(site_count).alias("site_count"),
        "available_lots",
        "split",
        "features",
    )
    return Output(spark, output).table("training_set", assembled).drop("features")


def compute_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a naive forecast that predicts ``lag_24``, as a baseline for other models."""
    test_df = features.build_training_set(
        *load_history_and_sites(spark, data_dir)
    ).part("test")
    predictions = test_df.withColumnsRenamed(
        {"available_lots": "actual", "lag_24": "predicted"}
    )
    return metrics_by_site_and_total(predictions).select(
        "scope", "carpark_id", "test_rows", "rmse", "mae", "r2"
    )


def audit_lag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between the 24-row training lag and the 24-hour serving lag."""
    hourly = readings.get_latest_valid_per_hour(
        read_table(spark, data_dir, "availability")
    )
    return features.compute_lag_mismatch(clean_readings(spark, data_dir), hourly)


def lookup_previous_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stay with site attributes and the count for the same hour on the previous day."""
    availability, sites = load_history_and_sites(spark, data_dir)
    stays = read_table(spark, data_dir, "stays")
    hourly = readings.get_lookback_hourly_counts(availability, stays, "start_ts")
    lagged = readings.lookup_previous_day(stays, hourly, "start_ts")
    enriched = lookup_join(lagged, sites.withColumn("known", lit(True)), "carpark_id")
    return enriched.fillna(False, "known").select(
        "stay_id",
        "carpark_id",
        "known",
        "area",
        "agency",
        "total_lots",
        "lag_hour",
        "lag_24",
    )


def serving_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build and write each stay's feature vector using the same label encodings as training."""
    output_paths = Output(spark, output)
    availability, sites = load_history_and_sites(spark, data_dir)
    stays = read_table(spark, data_dir, "stays")
    cleaned = readings.clean_readings(
        availability, sites, ONE_HOT.max_lots, listed_agency=True
    )
    vocabulary = features.serving_vocabulary(
        encoding.fit_label_encoding(cleaned), ONE_HOT
    )
    hourly = readings.get_lookback_hourly_counts(availability, stays, "start_ts")
    features_df = features.serving_features(stays, sites, hourly, vocabulary)
    assembled = encoding.assemble_features(
        features_df, ONE_HOT.columns, vocabulary.sizes["carpark_id"]
    )
    site_index = col("carpark_encoded").alias("site_index")
    output_paths.report("unusable_stays", features.unusable_stays(stays, sites))
    return output_paths.table(
        "serving_features",
        assembled.select(
            "stay_id", *ONE_HOT.columns, site_index, "lag_observed", "features"
        ),
    ).drop("features")

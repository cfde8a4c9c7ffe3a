"""Feature engineering for model training and scoring."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    weekday,
    when,
)

from lotwise.functions.clock import DEFAULT_HOLIDAYS, hour_start, is_holiday
from lotwise.operators.encoding import Vocabulary, fit_label_encoding
from lotwise.operators.joins import lookup_join
from lotwise.operators.ordering import add_row_lags
from lotwise.operators.readings import (
    PLAUSIBLE_MAX_LOTS,
    TRAINING_MAX_LOTS,
    clean_readings,
    get_latest_valid_per_hour,
    lookup_previous_day,
)
from lotwise.operators.splitting import split_chronologically
from lotwise.workspace import materialize

log = logging.getLogger(__name__)

LAG_ROWS = 24
ROW_KEY = ("carpark_id", "seq")


@dataclass(frozen=True)
class FeatureSpec:
    """Feature engineering options and the ordered list of model input columns.

    ``lag`` selects the reading 24 ``rows`` earlier, the reading 24 ``hours`` earlier (matching the
    serving lookup), or no lag. With ``one_hot``, one indicator per car park is appended to the
    columns, the agency comes from the sites table, and the label encoding is fitted on all clean
    readings rather than only those with a lag value.
    """

    columns: tuple[str, ...]
    lag: Literal["rows", "hours"] | None
    one_hot: bool = False
    max_lots: int = TRAINING_MAX_LOTS


LAGGED = FeatureSpec(
    columns=(
        "hour",
        "day_of_week",
        "is_weekend",
        "is_holiday",
        "lag_24",
        "total_lots",
        "area_encoded",
        "agency_encoded",
        "carpark_encoded",
    ),
    lag="rows",
)
HOUR_LAGGED = replace(LAGGED, lag="hours")
UNLAGGED = FeatureSpec(
    tuple(name for name in LAGGED.columns if name != "lag_24"), lag=None
)
ONE_HOT = FeatureSpec(
    columns=(
        "hour",
        "day_of_week",
        "is_weekend",
        "total_lots",
        "area_encoded",
        "agency_encoded",
        "lag_24",
    ),
    lag="rows",
    one_hot=True,
    max_lots=PLAUSIBLE_MAX_LOTS,
)


@dataclass(frozen=True)
class TrainingSet:
    """Chronologically split feature ``rows``, with their source ``readings`` and label encoding."""

    rows: DataFrame
    readings: DataFrame
    sizes: Mapping[str, int]
    vocabulary: Vocabulary
    spec: FeatureSpec
    holidays: Sequence[date]

    def part(self, *split_names: str) -> DataFrame:
        """Return the rows that belong to the given splits."""
        return self.rows.filter(col("split").isin(*split_names))


def calendar_features(
    rows: DataFrame,
    time: str = "timestamp",
    holidays: Sequence[date] = DEFAULT_HOLIDAYS,
) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (0 for Monday), ``is_weekend`` and ``is_holiday``."""
    return rows.withColumns(
        {
            "hour": hour(time),
            "day_of_week": weekday(time),
            "is_weekend": (weekday(time) >= 5).cast("int"),
            "is_holiday": is_holiday(time, holidays).cast("int"),
        }
    )


def _add_reading_lags(
    readings: DataFrame, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    order_by = ["timestamp", "available_lots", asc_nulls_last("agency")]
    return add_row_lags(readings, "carpark_id", order_by, lags)


def row_lag_features(
    readings: DataFrame, lags: Sequence[int] = (LAG_ROWS,)
) -> DataFrame:
    """Add ``seq`` and ``lag_N``, the car park's available lots N clean readings earlier."""
    return _add_reading_lags(
        readings, {f"lag_{offset}": ("available_lots", offset) for offset in lags}
    )


def build_training_set(
    availability: DataFrame,
    sites: DataFrame,
    spec: FeatureSpec = LAGGED,
    holidays: Sequence[date] = DEFAULT_HOLIDAYS,
    validation: bool = False,
) -> TrainingSet:
    """Clean, lag, encode and split the history, dropping readings that lack a required lag."""
    cleaned = clean_readings(
        availability, sites, spec.max_lots, spec.one_hot, sites.count()
    )
    readings = row_lag_features(cleaned, [LAG_ROWS] if spec.lag == "rows" else [])
    if spec.lag == "hours":
        hourly = get_latest_valid_per_hour(availability)
        readings = lookup_previous_day(readings, hourly, "timestamp", selective=False)
    readings = materialize(readings, "readings")
    usable = readings.dropna(subset="lag_24") if spec.lag else readings
    vocabulary = fit_label_encoding(readings if spec.one_hot else usable)
    split = split_chronologically(usable, ["carpark_id", "seq"], validation)
    uncovered_years = split.years - {day.year for day in holidays}
    if uncovered_years and "is_holiday" in spec.columns:
        log.warning(
            "No holidays were given for %s, so is_holiday is 0 there.",
            sorted(uncovered_years),
        )
    rows = calendar_features(vocabulary.encode(split.rows), holidays=holidays)
    return TrainingSet(rows, readings, split.sizes, vocabulary, spec, holidays)


def serving_vocabulary(vocabulary: Vocabulary, spec: FeatureSpec) -> Vocabulary:
    """Exclude car parks that were encoded but had too few readings to be used in training."""
    if not spec.one_hot:
        return vocabulary
    is_untrained = (col("feature") == "carpark_id") & (col("readings") <= LAG_ROWS)
    return replace(vocabulary, labels=vocabulary.labels.filter(~is_untrained))


def site_features(sites: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the capacity and label-encoded attributes of each car park in ``sites``."""
    site_attributes = sites.select("carpark_id", "area", "agency", "total_lots")
    return vocabulary.encode(site_attributes).drop("area", "agency")


def serving_features(
    stays: DataFrame, sites: DataFrame, hourly: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build features for stays with a start time and a known car park. Missing lags become 0."""
    lagged = lookup_previous_day(stays.dropna(subset="start_ts"), hourly, "start_ts")
    enriched = lookup_join(
        lagged, site_features(sites, vocabulary), "carpark_id", "inner"
    )
    imputed = enriched.withColumn("lag_observed", col("lag_24").isNotNull()).fillna(
        0, "lag_24"
    )
    return calendar_features(imputed, "start_ts")


def unusable_stays(stays: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the stays that cannot be forecast, with a ``reason`` column."""
    known_sites = sites.select("carpark_id", lit(True).alias("listed"))
    reason = when(col("listed").isNull(), "unknown_site").when(
        col("start_ts").isNull(), "no_time"
    )
    flagged = lookup_join(stays, known_sites, "carpark_id").withColumn("reason", reason)
    return flagged.dropna(subset="reason").drop("listed")


def compute_lag_mismatch(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Summarize the differences between the 24-row lag and the 24-hour lag per car park."""
    lags = {
        "row_lag": ("available_lots", LAG_ROWS),
        "row_lag_time": ("timestamp", LAG_ROWS),
    }
    lagged = _add_reading_lags(readings, lags).dropna(subset="row_lag")
    abs_difference = F.abs(col("row_lag") - col("lag_24"))
    return (
        lookup_previous_day(lagged, hourly, "timestamp", selective=False)
        .groupBy("carpark_id")
        .agg(
            count("*").alias("readings"),
            count_if(hour_start("row_lag_time") == col("lag_hour")).alias("aligned"),
            count_if(col("lag_24").isNull()).alias("hour_lag_missing"),
            count_if(abs_difference > 0).alias("differing"),
            avg(abs_difference).alias("mean_abs_difference"),
        )
    )

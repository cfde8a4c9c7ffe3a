"""Reading validation, cleaning and the hourly lookups used for forecasting."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    to_date,
    when,
    window,
)

from lotwise.functions.clock import from_epoch_hour, to_epoch_hour
from lotwise.operators.joins import (
    repartition_by_keys,
    repartition_by_range,
    write_bucketed_table,
    lookup_join,
)
from lotwise.workspace import materialize

CAR_LOTS = "C"

# Upper bounds on valid available-lot counts: one for training, one for all other uses.
TRAINING_MAX_LOTS = 2870
PLAUSIBLE_MAX_LOTS = 5000

_COUNT_RANGE = 2**31
_SITE_HOUR_KEYS = ("carpark_id", "hour_start")


def is_car_reading() -> Column:
    """Return whether a reading has the car lot type."""
    return col("lot_type").eqNullSafe(CAR_LOTS)


def is_cross_feed_duplicate() -> Column:
    """Return whether a reading is an LTA feed duplicate for a site covered by the HDB feed."""
    return col("agency").eqNullSafe("HDB") & col("source").eqNullSafe("lta")


def has_valid_count(max_lots: int = PLAUSIBLE_MAX_LOTS) -> Column:
    """Return whether ``available_lots`` is between 0 and ``max_lots``, inclusive."""
    return col("available_lots").between(0, max_lots)


def reading_agency() -> Column:
    """Return a reading's agency, defaulting to HDB for the single-agency HDB feed, which omits it."""
    return coalesce("agency", when(col("source") == "hdb", "HDB"))


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add the ``reading_date`` partition column."""
    return readings.withColumn("reading_date", to_date("timestamp"))


def filter_by_period(
    readings: DataFrame, since: Column | None = None, until: Column | None = None
) -> DataFrame:
    """Filter readings to the interval ``[since, until)``. Both bounds must be constants.

    The predicates are pushed down to the scan, with partition pruning if the readings are
    partitioned by ``reading_date``.
    """
    has_reading_date = "reading_date" in readings.columns
    timestamp = col("timestamp")
    reading_date = col("reading_date")
    if since is not None:
        readings = readings.filter(
            (timestamp >= since)
            & (reading_date >= to_date(since) if has_reading_date else True)
        )
    if until is not None:
        readings = readings.filter(
            (timestamp < until)
            & (reading_date <= to_date(until) if has_reading_date else True)
        )
    return readings


def filter_valid_car_readings(
    availability: DataFrame, max_lots: int = PLAUSIBLE_MAX_LOTS
) -> DataFrame:
    """Keep car readings with a car park ID and a valid count, excluding cross-feed duplicates."""
    has_carpark_id = col("carpark_id").isNotNull()
    return availability.filter(
        has_carpark_id
        & is_car_reading()
        & ~is_cross_feed_duplicate()
        & has_valid_count(max_lots)
    )


def clean_readings(
    availability: DataFrame,
    sites: DataFrame,
    max_lots: int = TRAINING_MAX_LOTS,
    listed_agency: bool = False,
    site_count: int | None = None,
) -> DataFrame:
    """Enrich valid car readings with site area and capacity, dropping sites without an area.

    The agency comes from the reading, or from ``sites`` if ``listed_agency`` is set. The join
    avoids shuffling the readings when ``site_count`` indicates that ``sites`` is small.
    """
    readings = filter_valid_car_readings(availability, max_lots).select(
        "carpark_id",
        "timestamp",
        "available_lots",
        reading_agency().alias("own_agency"),
    )
    site_lookup = sites.dropna(subset="area").select(
        "carpark_id", "agency", "area", "total_lots"
    )
    return lookup_join(readings, site_lookup, "carpark_id", "inner", site_count).select(
        "carpark_id",
        "timestamp",
        "available_lots",
        col("agency" if listed_agency else "own_agency").alias("agency"),
        "area",
        "total_lots",
    )


def cleaning_funnel(
    availability: DataFrame, sites: DataFrame, max_lots: int = TRAINING_MAX_LOTS
) -> DataFrame:
    """Count readings and sites by feed, day and outcome (the first failed rule, or ``kept``)."""
    site_lookup = sites.select("carpark_id", col("area").isNotNull().alias("has_area"))
    reading_outcome = (
        when(~is_car_reading(), "not_car")
        .when(is_cross_feed_duplicate(), "mirrored")
        .when(col("available_lots").isNull(), "no_count")
        .when(~has_valid_count(max_lots), "out_of_range")
    )
    daily_site_counts = (
        with_reading_date(availability)
        .groupBy(
            "source", "reading_date", "carpark_id", reading_outcome.alias("outcome")
        )
        .count()
    )
    site_outcome = (
        when(col("has_area").isNull(), "unknown_site")
        .when(~col("has_area"), "no_area")
        .otherwise("kept")
    )
    return (
        lookup_join(daily_site_counts, site_lookup, "carpark_id")
        .groupBy(
            "source", "reading_date", coalesce("outcome", site_outcome).alias("outcome")
        )
        .agg(F.sum("count").alias("readings"), count("carpark_id").alias("sites"))
    )


def _with_hour_start(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_start", window("timestamp", "1 hour")["start"])


def group_by_site_and_hour(readings: DataFrame) -> GroupedData:
    """Group readings by ``carpark_id`` and ``hour_start``, the timestamp truncated to the hour."""
    return _with_hour_start(readings).groupBy(*_SITE_HOUR_KEYS)


def latest_count(condition: Column | None = None) -> Column:
    """Return the latest count in a site-hour group, breaking ties by the larger count.

    Counts must be non-negative. The sort key packs the offset into the hour and the count (in the
    low-order bits) into one value. This allows a hash aggregate, whereas a struct key would
    require sorting all readings.
    """
    offset_in_hour = col("timestamp") - col("hour_start")
    sort_key = offset_in_hour * _COUNT_RANGE + expr(
        "INTERVAL 1 MICROSECOND * available_lots"
    )
    return max_by(
        "available_lots", sort_key if condition is None else when(condition, sort_key)
    )


def _aggregate_latest_reading(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.max("timestamp").alias("last_timestamp"),
        latest_count().alias("available_lots"),
    )


def get_latest_per_hour(readings: DataFrame, by_day: bool = False) -> DataFrame:
    """Return the timestamp and count of the latest reading per car park and hour.

    If ``by_day`` is set, add ``reading_date`` and range-partition and sort the result for a
    date-partitioned write.
    """
    if by_day:
        keys = ("reading_date", *_SITE_HOUR_KEYS)
        range_partitioned = repartition_by_range(
            with_reading_date(_with_hour_start(readings)), *keys
        )
        return _aggregate_latest_reading(
            range_partitioned.groupBy(*keys)
        ).sortWithinPartitions(*keys)
    repartitioned = repartition_by_keys(
        _with_hour_start(readings), *_SITE_HOUR_KEYS, sized_as=readings
    )
    return _aggregate_latest_reading(repartitioned.groupBy(*_SITE_HOUR_KEYS))


def get_latest_valid_per_hour(availability: DataFrame) -> DataFrame:
    """Return the latest valid reading per car park and hour."""
    return get_latest_per_hour(filter_valid_car_readings(availability))


def materialize_hourly_counts(availability: DataFrame) -> DataFrame:
    """Materialize the latest valid hourly counts for reuse, partitioned by ``reading_date``."""
    counts = get_latest_valid_per_hour(availability).drop("last_timestamp")
    counts_with_date = counts.withColumn("reading_date", to_date("hour_start"))
    readings = filter_valid_car_readings(availability)
    return write_bucketed_table(
        counts_with_date, "hourly", _SITE_HOUR_KEYS, ["reading_date"], sized_as=readings
    )


def get_lookback_hourly_counts(
    availability: DataFrame,
    df: DataFrame,
    time: str,
    max_days_back: int = 1,
    min_days_back: int = 1,
) -> DataFrame:
    """Return the latest valid hourly readings within the lookback window of ``df``.

    The window runs from ``max_days_back`` to ``min_days_back`` days before the values in the
    ``time`` column. Only that period is scanned, so next-day forecasts avoid reading the full history.
    """
    min_hour, max_hour = df.agg(
        to_epoch_hour(F.min(time)), to_epoch_hour(F.max(time))
    ).first()
    if min_hour is None:
        return get_latest_valid_per_hour(availability.limit(0))
    since = from_epoch_hour(min_hour - 24 * max_days_back)
    until = from_epoch_hour(max_hour - 24 * min_days_back + 1)
    return get_latest_valid_per_hour(filter_by_period(availability, since, until))


def lookup_hourly_count(
    df: DataFrame,
    hourly: DataFrame,
    hour_col: str,
    output_col: str,
    selective: bool = True,
) -> DataFrame:
    """Add the count from ``hourly`` as ``output_col``, matching exactly on car park and ``hour_col``.

    Use ``selective`` when ``df`` needs only a small fraction of the hours. The distinct join keys
    are materialized first so that, if Spark finds them small, it can filter the readings before
    aggregating. Otherwise, ``df`` is assumed to span the hours as the counts do, and is shuffled
    to match their partitioning.
    """
    join_keys = ["carpark_id", hour_col]
    counts = hourly.select(
        "carpark_id",
        col("hour_start").alias(hour_col),
        col("available_lots").alias(output_col),
    )
    if not selective:
        return df.join(counts, join_keys, "left").select(*df.columns, output_col)
    distinct_keys = materialize(df.select(*join_keys).distinct(), "wanted-hours")
    return lookup_join(
        df, counts.join(distinct_keys, join_keys, "left_semi"), join_keys
    )


def lookup_previous_day(
    df: DataFrame, hourly: DataFrame, time: str, selective: bool = True
) -> DataFrame:
    """Add ``lag_hour``, the hour of ``time`` on the previous day, and its count as ``lag_24``."""
    with_lag_hour = df.withColumn("lag_hour", from_epoch_hour(to_epoch_hour(time) - 24))
    return lookup_hourly_count(with_lag_hour, hourly, "lag_hour", "lag_24", selective)

"""Public holiday lookups from a calendar table with ``holiday_date`` and ``holiday_name``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from lotwise.operators.joins import lookup_join


def collect_holiday_dates(calendar: DataFrame) -> list[date]:
    """Collect the sorted, distinct holiday dates for jobs and models that take ``holidays``."""
    return sorted(
        day for (day,) in calendar.select("holiday_date").dropna().distinct().collect()
    )


def with_holidays(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday``, ``holiday_name`` and ``year_covered`` to rows with a ``reading_date``.

    If a date has several names, the first in sort order is used. A year is covered if the calendar
    has at least one date in it; in other years, ``is_holiday`` defaults to 0 and means unknown.
    """
    holiday_lookup = (
        calendar.dropna(subset="holiday_date")
        .groupBy(col("holiday_date").alias("reading_date"))
        .agg(lit(1).alias("is_holiday"), F.min("holiday_name").alias("holiday_name"))
    )
    dates = collect_holiday_dates(calendar)
    flagged = lookup_join(
        readings.drop("is_holiday"),
        holiday_lookup,
        "reading_date",
        table_rows=len(dates),
    )
    is_year_covered = year("reading_date").isin({day.year for day in dates})
    return flagged.fillna(0, "is_holiday").withColumn("year_covered", is_year_covered)


def count_rows_in_uncovered_years(readings: DataFrame) -> DataFrame:
    """Count the ``with_holidays`` output rows in each year that the calendar does not cover."""
    uncovered_by_year = readings.filter("NOT year_covered").groupBy(
        year("reading_date").alias("year")
    )
    return uncovered_by_year.agg(count("*").alias("readings"))

"""Arithmetic on local wall-clock timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts times that fall in a DST gap. These expressions avoid that.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    day,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    substring,
    timestamp_add,
    to_date,
    translate,
    unix_date,
    unix_micros,
    weekday,
    year,
)

LOCAL_ZONE = "+08:00"

# Singapore's public holidays in March and April 2025: Hari Raya Puasa and Good Friday.
DEFAULT_HOLIDAYS = (date(2025, 3, 31), date(2025, 4, 18))

_EPOCH = datetime(1970, 1, 1)


def local_time_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def wall_clock(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert ``instant`` to local time in ``zone``."""
    utc = timestamp_add("MICROSECOND", unix_micros(instant), local_time_literal(_EPOCH))
    return convert_timezone(lit("UTC"), lit(zone), utc)


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(time), month(time), day(time), hour(time), zero, zero
    )


def to_epoch_hour(time: Column | str) -> Column:
    """Convert ``time`` to whole hours since 1970, so that hours can be subtracted."""
    return unix_date(to_date(time)).cast("long") * 24 + hour(time)


def from_epoch_hour(epoch_hour: Column | str | int) -> Column:
    """Return the start timestamp of an epoch hour (see ``to_epoch_hour``)."""
    return add_hours(local_time_literal(_EPOCH), epoch_hour)


def year_of_epoch_hour(epoch_hour: int) -> int:
    """Return the calendar year of an epoch hour (see ``to_epoch_hour``)."""
    return (_EPOCH + timedelta(hours=epoch_hour)).year


def add_hours(time: Column | str, hours: Column | str | int) -> Column:
    """Add a whole number of hours, which may be negative, to ``time``."""
    return timestamp_add("HOUR", lit(hours) if isinstance(hours, int) else hours, time)


def seconds_since_epoch(time: Column | str) -> Column:
    """Return wall-clock seconds since 1970, truncating fractional seconds."""
    return to_epoch_hour(time) * 3600 + minute(time) * 60 + second(time)


def _nearest_half_hour_index(time: Column | str) -> Column:
    return floor((minute(time) + 15) / 30)


def round_to_half_hour(time: Column | str) -> Column:
    """Round to the nearest half hour. Seconds are ignored, and :15 and :45 round up."""
    return timestamp_add(
        "MINUTE", 30 * _nearest_half_hour_index(time), hour_start(time)
    )


def half_hour_of_week(time: Column | str) -> Column:
    """Return the nearest half-hour slot of the week: 0 (Monday 00:00) to 335 (Sunday 23:30)."""
    return (weekday(time) * 48 + hour(time) * 2 + _nearest_half_hour_index(time)) % 336


def is_holiday(time: Column | str, holidays: Sequence[date]) -> Column:
    """Check whether ``time`` falls on a date in ``holidays``."""
    return to_date(time).isin(list(holidays))


def file_stamp(time: Column) -> Column:
    """Format ``time`` as in snapshot filenames: ``yyyy-MM-dd_HH-mm-ss``."""
    return translate(substring(time.cast("string"), 1, 19), " :", "_-")

"""Strict parsers for strings from feeds and manually maintained spreadsheets.

Spark's casts are lenient, accepting padding, ``1.5`` as an integer or ``NaN``. Each parser here
validates the format first and returns null on a mismatch, so malformed input never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    crc32,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from lotwise.functions.clock import LOCAL_ZONE, wall_clock

MONEY = "decimal(12,2)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _cast_if_matches(text, r"[+-]?\d+", "int")


def decimal_number(text: Column) -> Column:
    """Parse a decimal number as a double."""
    return _cast_if_matches(text, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "double")


def money(text: Column) -> Column:
    """Parse an amount such as ``$1.20``: up to six digits and two decimals; ``$`` is optional."""
    return _cast_if_matches(translate(text, "$", ""), r"\d{1,6}(\.\d{1,2})?", MONEY)


def sensor_time(text: Column) -> Column:
    """Parse a valid local timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss``."""
    return _cast_if_matches(text, rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d", "timestamp_ntz")


def to_local_time(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse an ISO timestamp with an offset or ``Z`` and convert it to local time in ``zone``."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    pattern = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return wall_clock(_cast_if_matches(with_seconds, pattern, "timestamp"), zone)


def timestamp_from_filename(name: Column) -> Column:
    """Extract the local timestamp from a filename like ``word_word_yyyy-MM-dd_HH-mm-ss_rest``."""
    timestamp_str = regexp_extract(
        name, rf"\A[^_]+_[^_]+_({_DATE_PATTERN}_\d\d-\d\d-\d\d)_", 1
    )
    return regexp_replace(timestamp_str, r"_(\d\d)-(\d\d)-", " $1:$2:").try_cast(
        "timestamp_ntz"
    )


def parse_second_of_day(text: Column, separator: Column) -> Column:
    """Parse a 12-hour time such as ``07:30 PM`` into seconds since midnight.

    ``separator`` is the required character between hour and minute: a colon or a dot.
    """
    padded = lpad(text, len("07:30 PM"), "0")
    hour = padded.substr(1, 2).try_cast("int")
    minute = padded.substr(4, 2).try_cast("int")
    is_pm = padded.substr(7, 1).isin("P", "p").cast("int")
    is_valid = text.rlike(r"(?i)\A(0?[1-9]|1[0-2])[:.][0-5]\d [AP]M\z")
    seconds = (hour % 12 + 12 * is_pm) * 3600 + minute * 60
    return when(is_valid & text.contains(separator), seconds)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object, or return null. Leaf fields of ``schema`` must be strings.

    Spark's parser ignores anything after the first object. To detect trailing content, the text is
    first parsed inside an array, where a sentinel derived from the text must be the next element.
    """
    sentinel = crc32(text).cast("string")
    array_json = concat(lit("["), text, lit(',{"sentinel":"'), sentinel, lit('"}]'))
    parsed_array = from_json(
        array_json, "array<struct<sentinel: string>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = text.rlike(r"\A\s*\{") & (
        get(parsed_array, 1)["sentinel"] == sentinel
    )
    return when(is_single_object, _parse_object(text, schema))


def _parse_object(text: Column, schema: StructType) -> Column:
    """Parse the top level of an object, then parse each nested object from its raw JSON.

    Spark would drop a whole array if one element had the wrong type. This nulls only that element.
    """
    nested_types = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }
    shallow_schema = StructType()
    for field in schema:
        is_array = isinstance(field.dataType, ArrayType)
        shallow_schema.add(
            field.name, ArrayType(StringType()) if is_array else StringType()
        )
    parsed = from_json(text, shallow_schema, _STRICT_JSON_OPTIONS)

    def parse_fields(value: Column) -> Column:
        return struct(
            *(
                _parse_nested(value[name], nested_types.get(name)).alias(name)
                for name in schema.names
            )
        )

    # A single-element array lets ``parse_fields`` reuse the result without reparsing the JSON.
    return transform(array(parsed), parse_fields)[0] if nested_types else parsed


def _parse_nested(raw: Column, data_type: ArrayType | StructType | None) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            raw, lambda element: _parse_object(element, data_type.elementType)
        )
    return raw if data_type is None else _parse_object(raw, data_type)

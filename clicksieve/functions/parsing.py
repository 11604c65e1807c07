"""Strict parsing of strings into typed values.

Malformed input returns null instead of raising, regardless of the session's ANSI mode or time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode,
    lit,
    substring_index,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    StringType,
    TimestampType,
)

# Timestamp format of the click feed, and the regex that strictly validates it.
TIME_FORMAT = "MM/dd/yyyy H:mm"
_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} ([01]?\d|2[0-3]):[0-5]\d\z"

# Spark's built-in casts also accept "NaN", "1.5f", hexadecimal and tabs, which are invalid prices.
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse `text` as a timestamp, assuming UTC unless the format includes a time zone."""
    if time_format == TIME_FORMAT:
        # Hot path for every click: arithmetic is faster than parsing a pattern or a time zone.
        iso_date = concat_ws(
            "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
        )
        epoch_days = unix_date(iso_date.try_cast("date"))
        time_str = text.substr(12, 5)
        hour, minute = (
            substring_index(time_str, ":", idx).try_cast("bigint") for idx in (1, -1)
        )
        epoch_seconds = ((epoch_days * 24 + hour) * 60 + minute) * 60
        return when(text.rlike(_TIME_PATTERN), timestamp_seconds(epoch_seconds))
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
        return try_to_timestamp(text, lit(time_format))
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in an expression that blocks predicate pushdown.

    Otherwise the optimiser inlines the expression into every filter on it, re-parsing each row.
    """
    return explode(array(value))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column, data_type: FractionalType) -> Column:
    """Parse a decimal with optional sign, point and exponent; null if it overflows `data_type`."""
    number = when(text.rlike(_DECIMAL_PATTERN), text)
    if not isinstance(data_type, DecimalType):
        return finite_or_null(number.try_cast(data_type))
    # Check the magnitude first: rescaling a value like "1e-999999999" would need a billion digits.
    magnitude = F.abs(number.try_cast("double"))
    zero_on_underflow = when(
        magnitude < 10.0 ** -(data_type.scale + 1), lit(0).cast(data_type)
    )
    return zero_on_underflow.when(
        magnitude < 10.0**data_type.precision * 2, number.try_cast(data_type)
    )


def parse_value(
    text: Column, data_type: DataType, time_format: str = TIME_FORMAT
) -> Column:
    """Convert text to any Spark type, trimming surrounding spaces for non-string types."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return parse_time(trim(text), time_format)
    if isinstance(data_type, FractionalType):
        return parse_number(trim(text), data_type)
    return trim(text).try_cast(data_type)


def parse_click_id(click_id: Column) -> Column:
    """Parse a click id of 1 to 18 digits as a bigint, returning null for anything else."""
    return when(click_id.rlike(r"\A\d{1,18}\z"), click_id.try_cast("bigint"))

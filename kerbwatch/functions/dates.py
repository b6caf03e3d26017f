"""Strict date and time parsing, and cyclical encoding of time features."""

import math
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    day,
    lit,
    month,
    sin,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    try_to_date,
    when,
    year,
)

from kerbwatch.functions.numbers import round_half_even

TIME_OF_DAY_REGEX = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
CYCLICAL_DECIMALS = 9

# Digits allowed in each date pattern field; Spark's parser is more lenient on its own.
DATE_FIELD_REGEXES = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}

# Abbreviated day names, keyed by the source data's day-of-week number.
DAY_NAMES = {1: "Sun", 2: "Mon", 3: "Tue", 4: "Wed", 5: "Thu", 6: "Fri", 7: "Sat"}


def parse_date(date_str: Column, pattern: str) -> Column:
    """Parse a date that exactly matches the Spark date pattern; return null otherwise."""
    tokens = [match.group() for match in re.finditer(r"(.)\1*", pattern)]
    regex = "".join(
        DATE_FIELD_REGEXES.get(token, r"\w+") if token.isalpha() else re.escape(token)
        for token in tokens
    )
    return when(date_str.rlike(rf"\A{regex}\z"), try_to_date(date_str, pattern))


def parse_hour(time_str: Column) -> Column:
    """Extract the hour from an ``H:M`` string up to 23:59; return null if invalid."""
    return when(
        time_str.rlike(TIME_OF_DAY_REGEX),
        substring_index(time_str, ":", 1).try_cast("int"),
    )


def combine_date_and_time(date: Column, time_str: Column) -> Column:
    """Combine a date and a valid ``H:M`` string into a local timestamp."""
    hour, minute = (
        substring_index(time_str, ":", index).try_cast("int") for index in (1, -1)
    )
    return try_make_timestamp_ntz(
        year(date), month(date), day(date), hour, minute, lit(0)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or local timestamp."""
    return trunc(timestamp.cast("date"), "week")


def cyclical_sin(value: Column, period: int) -> Column:
    """Return the sine component of a cyclical encoding, which keeps 23:00 close to 00:00."""
    return round_half_even(sin(value * math.tau / period), CYCLICAL_DECIMALS)


def cyclical_cos(value: Column, period: int) -> Column:
    """Return the cosine component of a cyclical encoding."""
    return round_half_even(cos(value * math.tau / period), CYCLICAL_DECIMALS)

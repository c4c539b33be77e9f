"""Date and time arithmetic in UTC, independent of the session time zone."""

import operator
import re
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    rpad,
    timestamp_micros,
    trim,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tillhouse.errors import InvalidArgument
from tillhouse.functions.money import integer_divide

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

UNKNOWN_PERIOD = "unknown"

_MAX_DAY_RANGES = 32
_JULIAN_DAY_OF_UNIX_EPOCH = 2_440_588
_DATE_WITH_OPTIONAL_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down; negative before 1970."""
    micros = unix_micros(timestamp)
    return integer_divide(micros - pmod(micros, lit(period_micros)), period_micros)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_MICROS).cast("int"))


def month_label(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, or ``unknown`` if null, so it is always a valid folder name."""
    year = lpad(F.year(day).cast("string"), 4, "0")
    month = lpad(F.month(day).cast("string"), 2, "0")
    return coalesce(concat(year, lit("-"), month), lit(UNKNOWN_PERIOD))


def in_month(timestamp_col: str, label: str) -> Column:
    """Match timestamps with the given ``month_label``, using a range to allow file skipping."""
    if label == UNKNOWN_PERIOD:
        return col(timestamp_col).isNull()
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", label):
        raise InvalidArgument(f"{label!r} is neither YYYY-MM nor {UNKNOWN_PERIOD!r}")
    first_day = lit(f"{label}-01").cast("date")
    return (col(timestamp_col) >= _utc_midnight(first_day)) & (
        col(timestamp_col) < _utc_midnight(add_months(first_day, 1))
    )


def date_range_filter(timestamp_col: str, days: Collection[date | None]) -> Column:
    """Build a predicate that matches all timestamps on the given UTC days and allows file skipping.

    The days are split at the largest gaps into a limited number of ranges, so with many
    non-contiguous days the predicate may also match other days.
    """
    sorted_days = sorted(day for day in days if day)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_days)
        if (after - before).days > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    bounds = sorted(
        [
            *sorted_days[:1],
            *(day for gap in largest_gaps for day in gap),
            *sorted_days[-1:],
        ]
    )
    timestamp = col(timestamp_col)
    ranges = (
        (timestamp >= _utc_midnight(lit(first)))
        & (timestamp < _utc_midnight(lit(last) + 1))
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(
        operator.or_, ranges, timestamp.isNull() if None in days else lit(False)
    )


def _utc_midnight(day: Column) -> Column:
    return timestamp_micros(unix_date(day) * DAY_MICROS)


def week_label(day: Column | str) -> Column:
    """Return the Monday of a date's week as a string, or ``unknown`` if null."""
    return coalesce(trunc(day, "week").cast("string"), lit(UNKNOWN_PERIOD))


def year_label(day: Column | str) -> Column:
    """Return the year of a date as a string, or ``unknown`` if null."""
    return coalesce(F.year(day).cast("string"), lit(UNKNOWN_PERIOD))


def from_julian_day(day_number: Column) -> Column:
    """Convert a Julian day number to a date; for example, 2460311 is 2024-01-01."""
    return date_from_unix_date((day_number - _JULIAN_DAY_OF_UNIX_EPOCH).try_cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Trim spaces and parse ``YYYY-MM-DD[ HH:MM:SS]`` as UTC; return null for anything else.

    The regex is needed because Spark's cast rejects invalid dates but accepts many other formats.
    """
    trimmed = trim(text)
    with_zone = concat(rpad(trimmed, 19, " 00:00:00"), lit("Z"))
    return when(
        trimmed.rlike(_DATE_WITH_OPTIONAL_TIME), with_zone.try_cast("timestamp")
    )

"""Time expressions: change-log timestamp parsing, elapsed hours, calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years that survive a round trip through nanosecond timestamps; rows outside
# are typing mistakes (years 29xx) and are kept out of calendars.
MIN_PLAUSIBLE_YEAR = 1677
MAX_PLAUSIBLE_YEAR = 2262

# Change-log timestamps come as 'YYYY-MM-DD HH:MM:SS' or ISO 8601 with a 'T',
# an optional fraction and an optional trailing 'Z'. Both are local time.
# Some ISO values repeat the fraction ('...T07:00:00.000000.000000Z'); the
# second part carries no information and is ignored.
LOG_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9}){0,2}Z?$"
_LOG_TIMESTAMP_PARTS = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_timestamp(c) -> Column:
    """Parse a change-log timestamp text to TIMESTAMP_NTZ, or null if it does not parse."""
    text = F.trim(_col(c))
    normal = F.concat(F.regexp_extract(text, _LOG_TIMESTAMP_PARTS, 1), F.lit(" "),
                      F.regexp_extract(text, _LOG_TIMESTAMP_PARTS, 2))
    return F.when(text.rlike(LOG_TIMESTAMP_PATTERN), normal.try_cast("timestamp_ntz"))


def parse_log_long(c) -> Column:
    """Parse an integer code or id stored as text, or null if it is not an integer."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def hours_between(start, end) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (negative if earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def whole_days_between(start, end) -> Column:
    """Completed 24-hour days from ``start`` to ``end``, floored."""
    return F.floor(F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000)).cast("int")


def iso_weekday(c) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def ten_day_start(c) -> Column:
    """First day of the ten-day period of a date: day 1, 11 or 21 (21 covers 21..31)."""
    d = F.to_date(_col(c))
    day = F.dayofmonth(d)
    start_day = F.when(day <= 10, 1).when(day <= 20, 11).otherwise(21)
    return F.make_date(F.year(d), F.month(d), start_day)


def month_start(c) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(c)), "month")


def plausible_year(c) -> Column:
    """True when the year of ``c`` lies in the range nanosecond clocks can hold."""
    y = F.year(_col(c))
    return y.between(MIN_PLAUSIBLE_YEAR, MAX_PLAUSIBLE_YEAR)


def completed_months(start, end) -> Column:
    """Completed calendar months from ``start`` to ``end``."""
    return F.timestamp_diff("MONTH", _col(start), _col(end)).cast("int")


def completed_years(start, end) -> Column:
    """Completed years from ``start`` to ``end`` (age)."""
    return F.timestamp_diff("YEAR", _col(start), _col(end)).cast("int")

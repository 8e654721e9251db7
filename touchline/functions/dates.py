"""Column expressions for dates, seasons and run labels. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column
from touchline.rules import STANDARD_RULES, Rules

# Two-digit years 69-99 map to the 1900s, and 00-68 to the 2000s.
CENTURY_PIVOT = 69
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp such as ``2022-08-20T15:00:00Z``, ignoring its time zone; null if invalid."""
    return to_column(text).try_cast("timestamp_ntz")


def expand_two_digit_year(year: Column) -> Column:
    """Expand a two-digit year to four digits using ``CENTURY_PIVOT``."""
    return year + F.when(year >= CENTURY_PIVOT, 1900).otherwise(2000)


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day-first date such as ``14/08/93`` or ``4/8/1993``; null for other formats and invalid dates."""
    text = to_column(text)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    raw_year = F.substring_index(text, "/", -1)
    expanded_year = expand_two_digit_year(raw_year.try_cast("int")).cast("string")
    year = F.when(F.length(raw_year) == 2, expanded_year).otherwise(raw_year)
    return F.when(
        text.rlike(DAY_MONTH_YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def season_start_year(date: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return the start year of the season that contains a date."""
    return F.year(date) - (F.month(date) < rules.season_start_month).cast("int")


def season_code(season: ColumnOrName) -> Column:
    """Return the archive folder name for a season: 1999 becomes ``9900``."""
    season = to_column(season)
    return F.lpad((season % 100 * 100 + (season + 1) % 100).cast("string"), 4, "0")


def format_run_date(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` run label."""
    return F.date_format(to_column(timestamp).cast("date"), "yyyyMMdd")


def format_run_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyyMMdd-HHmm`` run label."""
    return F.concat(
        format_run_date(timestamp),
        F.format_string("-%02d%02d", F.hour(timestamp), F.minute(timestamp)),
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return to_column(timestamp).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("bigint")

"""Date expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS

DateLike = date | Column

# yyyy-MM-dd from year 1 on, optionally followed by a space or T and HH:mm:ss.
_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def in_window(end: DateLike, days: int | Column = WINDOW_DAYS) -> Column:
    """Check whether ``date`` is between ``end - days`` and ``end``, inclusive."""
    return F.col("date").between(F.date_sub(F.lit(end), days), F.lit(end))


def window_end_dates(days: int = WINDOW_DAYS) -> Column:
    """Return the end dates of all trailing windows that contain ``date``."""
    return F.sequence("date", F.date_add("date", days))


def days_before(end: DateLike) -> Column:
    """Return the number of days from ``date`` to ``end``."""
    return F.datediff(F.lit(end), "date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def format_iso_date(day: Column | str) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return (F.col(day) if isinstance(day, str) else day).cast("string")


def try_parse_date(text: Column) -> Column:
    """Strictly parse an ISO string as a date, discarding any time part. Return null for any other input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_date(text: Column) -> Column:
    """Like ``try_parse_date``, but fail the job on malformed input, regardless of ANSI mode."""
    parse_error = F.raise_error(F.concat(F.lit("malformed date: "), text))
    return F.when(text.isNotNull(), F.coalesce(try_parse_date(text), parse_error))

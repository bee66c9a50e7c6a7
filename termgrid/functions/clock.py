"""Parse and format the times and dates in uploads. Unparseable input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions.text import as_column
from termgrid.schema import WEEKDAY_ABBREVIATIONS

HOUR = 3600

# Opening hours for all rooms, in seconds since midnight.
OPENING_SECONDS = 8 * HOUR
CLOSING_SECONDS = 22 * HOUR

# Upload formats: H:mm with optional seconds, H:mm:ss, and day/month/year.
_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
_STRICT_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def is_valid_time(text: Column | str, strict: bool = False) -> Column:
    """Check whether a string is a valid time (null for null input). ``strict`` requires seconds."""
    return as_column(text).rlike(_STRICT_TIME_PATTERN if strict else _TIME_PATTERN)


def time_text(text: Column | str, strict: bool = False) -> Column:
    """Normalize a time to ``HH:mm:ss`` so that it sorts chronologically as a string."""
    text = as_column(text)
    length = F.octet_length(text)
    padded = F.when(length == 8, text).otherwise(
        F.rpad(
            F.when(length == 5, text).otherwise(F.concat(F.lit("0"), text)), 8, ":00"
        )
    )
    return F.when(is_valid_time(text, strict), padded)


def time_to_hhmmss(text: Column | str) -> Column:
    """Encode a time as an ``HHmmss`` integer, the cheapest form to compare and shuffle."""
    scale = F.when(F.octet_length(text) > 5, 1).otherwise(100)
    return F.when(is_valid_time(text), F.replace(text, F.lit(":")).cast("int") * scale)


def hhmmss_to_seconds(hhmmss: str) -> Column:
    """Convert a column of ``time_to_hhmmss`` values to seconds since midnight."""
    hours = f"{hhmmss} div 10000"
    minutes = f"{hhmmss} div 100 % 100"
    seconds = f"{hhmmss} % 100"
    return F.expr(f"int({hours} * {HOUR} + {minutes} * 60 + {seconds})")


def format_seconds_as_time(seconds: str) -> Column:
    """Format seconds since midnight, given as a SQL expression, as ``HH:mm:ss``."""
    parts = f"{seconds} div {HOUR}", f"{seconds} div 60 % 60", f"{seconds} % 60"
    return F.expr(
        " || ':' || ".join(f"substr(string(100 + {part}), 2)" for part in parts)
    )


def date_value(text: Column | str) -> Column:
    """Parse a ``day/month/year`` string as a date."""
    iso_date = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(as_column(text).rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def weekday_abbreviation(date: Column | str) -> Column:
    """Return the abbreviated weekday name for a date."""
    return F.get(F.lit(list(WEEKDAY_ABBREVIATIONS)), F.weekday(date))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR)))

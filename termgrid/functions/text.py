"""Parse the numbers, lists and room names in uploads. Unparseable input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.schema import FEATURE_LISTS, NO_ROOM_NEEDED

# Tab, LF, VT, FF, CR, the byte order mark and every Unicode separator.
WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x{FEFF}\p{Z}]"


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, allowing only spaces around it."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def leading_integer(text: Column | str) -> Column:
    """Parse the leading 32-bit integer of a string, e.g. 25 from ``25 alunos``."""
    digits = F.regexp_extract(text, rf"\A{WHITESPACE_PATTERN}*+([+-]?[0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def stated_enrollment(text: Column | str) -> Column:
    """Parse an enrollment count leniently, defaulting to 0 when unknown."""
    return F.coalesce(leading_integer(text), F.lit(0))


def stated_capacity(text: Column | str) -> Column:
    """Parse a capacity leniently, treating 0 as unknown (null)."""
    return F.nullif(leading_integer(text), F.lit(0))


def room_name(text: Column | str) -> Column:
    """Return the room name, or null if it is missing or no room is needed."""
    text = as_column(text)
    return F.when(~text.isin("", NO_ROOM_NEEDED), text)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|{_anchored_run_pattern(WHITESPACE_PATTERN)}\z",
        "",
    )


def list_items(text: Column | str) -> Column:
    """Split a comma-separated list into distinct items, trimming only spaces as the bulk load does.

    Empty items are kept as ''. Null or empty input returns an empty array.
    """
    return _split_distinct(text, _strip_spaces_around_commas(text))


def clean_list_items(text: Column | str) -> Column:
    """Split like ``list_items``, but trim all whitespace as the row-wise load does."""
    fully_stripped = _strip_comma_padding(strip_whitespace(text), WHITESPACE_PATTERN)
    return _split_distinct(
        text,
        F.when(
            has_only_plain_spaces(text), _strip_spaces_around_commas(text)
        ).otherwise(fully_stripped),
    )


def has_only_plain_spaces(text: Column | str) -> Column:
    """Check cheaply that the only whitespace is the ASCII space. May return false negatives."""
    return ~as_column(text).rlike(r"[^\x20-\x7E\xA1-\x{167F}]")


def split_member_groups(class_group_name: Column | str) -> Column:
    """Split a class group, which may be a joint group, into its member student groups."""
    return F.array_remove(list_items(class_group_name), "")


def lists_features() -> Column:
    """Check whether either feature list of a timetable row is non-empty."""
    return F.concat_ws("", *FEATURE_LISTS.values()) != ""


def comparable_name(text: Column | str) -> Column:
    """Normalize a name for comparison: apply Unicode NFC, lowercase and remove whitespace.

    Spark has no built-in NFC function, so this calls the ICU library bundled with Spark.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose")
    composed = F.when(F.isnotnull(text), F.java_method(*normalizer, text, F.lit(False)))
    return F.regexp_replace(F.lower(composed), WHITESPACE_PATTERN, "")


def _split_distinct(text: Column | str, cleaned: Column) -> Column:
    return F.when(
        as_column(text) != "", F.array_distinct(F.split(cleaned, ","))
    ).otherwise(F.array())


def _strip_spaces_around_commas(text: Column | str) -> Column:
    """Trim list items, skipping the regex in the common case of at most one space after a comma."""
    text, trimmed = as_column(text), F.trim(text)
    slow_path = F.when(
        text.contains(" ,") | text.contains(",  "), _strip_comma_padding(trimmed, " ")
    )
    return slow_path.otherwise(F.replace(trimmed, F.lit(", "), F.lit(",")))


def _strip_comma_padding(text: Column, padding: str) -> Column:
    return F.regexp_replace(
        text, f"(?:{_anchored_run_pattern(padding)})?,{padding}*+", ","
    )


def _anchored_run_pattern(char_pattern: str) -> str:
    """Build a regex that matches only from the start of a run, so long runs take linear time."""
    return f"(?<!{char_pattern}){char_pattern}++"

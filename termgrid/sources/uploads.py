"""Parse and validate upload files: semicolon-delimited UTF-8 CSV with a header row.

Files arrive as rows of ``version_id`` and ``binary_file`` and are parsed with Spark's string
functions. Spark's CSV source is unsuitable: it skips blank lines, silently repairs invalid UTF-8
and unclosed quotes, and cannot report which record of which file is invalid.

Both readers return one row per record. The header row (``record_no`` 0, ``is_header`` true) holds
any file-level validation error, so even an empty file produces a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import time_text
from termgrid.functions.faults import bulk_validation_error, fault
from termgrid.functions.text import integer
from termgrid.operators.partitioning import (
    has_enough_partitions,
    is_skewed,
    spread,
    with_costly_columns,
)
from termgrid.schema import FIELDS

HEADER_LINE = ";".join(field.header for field in FIELDS)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_PATTERN = r'((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)\r?\n'
_FIELD_PATTERN = r'((?:[^";]++|"[^"]*+")*+);'
_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'

# Records from files above this size are repartitioned across tasks in contiguous chunks.
_LARGE_FILE_BYTES = 16 << 20
_RECORDS_PER_CHUNK = 2048


def read_by_position(files: DataFrame) -> DataFrame:
    """Parse the 13 typed fields by position, with each record's first error in ``fault``.

    An unquoted empty field is null and a quoted one is ''. Header names are ignored.
    """
    field_template = (
        "if(has_quotes OR get(fields, {0}) != '', get(fields, {0}), NULL) AS {1}"
    )
    raw_records = _parse_records(files, _decode).selectExpr(
        "*",
        *(
            field_template.format(index, field.name)
            for index, field in enumerate(FIELDS)
        ),
    )
    field_count_error = F.when(F.size("fields") != len(FIELDS), fault("field_count"))
    parsers = {"integer": integer, "time": time_text}
    return _with_fault(
        raw_records,
        [
            parsers.get(field.kind, F.col)(field.name).alias(field.name)
            for field in FIELDS
        ],
        field_count_error.otherwise(bulk_validation_error()),
    )


def read_by_header(files: DataFrame) -> DataFrame:
    """Parse the 13 fields as strings, matching columns by header name.

    Empty and missing fields are ''. Reports file-level errors, including ``header`` for a missing
    or duplicate column name, and ``field_count`` for records with more fields than the header.
    """
    field_cols = [
        F.expr(f"coalesce(get(fields, places[{index}]), '')").alias(field.name)
        for index, field in enumerate(FIELDS)
    ]
    field_count_error = F.when(F.size("fields") > F.col("width"), fault("field_count"))
    return _with_fault(
        _parse_records(files, _decode_with_header), field_cols, field_count_error
    )


def with_staged_fault(df: DataFrame, *rules: str) -> DataFrame:
    """Convert staged rows to records, adding each row's first violation of ``rules``."""
    validated_df = with_costly_columns(df, found=bulk_validation_error(rules))
    return validated_df.selectExpr(*df.columns, "false AS is_header", "found.*")


def first_fault(position_col: str) -> list[Column]:
    """Return aggregate expressions for the first ``fault``, if any, and a user-facing ``cause``."""
    first_error = (
        f"min(if(fault IS NULL, NULL, struct({position_col}, fault, field_name)))"
    )
    location = f"'in ' || {first_error}.field_name, 'at {position_col} ' || nullif({first_error}.{position_col}, 0)"
    return [
        F.expr(f"{first_error}.fault AS fault"),
        F.expr(f"nullif(concat_ws(' ', {first_error}.fault, {location}), '') AS cause"),
    ]


def first_faults(records: DataFrame, position_col: str = "record_no") -> DataFrame:
    """Return the first ``fault`` and its ``cause`` for each version that fails validation."""
    return (
        records.filter("fault IS NOT NULL")
        .groupBy("version_id")
        .agg(*first_fault(position_col))
    )


def status_by_fault() -> Column:
    """Map ``fault`` to a version ``status``. Missing or empty files are pending, not errors."""
    return (
        F.when(F.isnull("fault"), "processed")
        .when(F.col("fault").isin("missing", "empty"), "pending")
        .otherwise("error")
        .alias("status")
    )


def digest() -> Column:
    """Return the SHA-256 ``digest`` of ``binary_file``, to compare files without shuffling them."""
    return F.sha2("binary_file", 256).alias("digest")


def format_record(values: Sequence[Column]) -> Column:
    """Serialize ``values`` as a CSV record that round-trips, without a line terminator."""

    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        unquoted = F.coalesce(value, F.lit(""))
        return F.when((value == "") | value.rlike(r'[;"\r\n]'), quoted).otherwise(
            unquoted
        )

    return F.concat_ws(";", *(format_field(value.cast("string")) for value in values))


def _decode(files: DataFrame) -> DataFrame:
    """Decode each file to newline-terminated ``text``, or set ``file_fault`` if it is invalid."""
    raw_text = F.col("binary_file").cast("string")
    quote_count = F.octet_length(raw_text) - F.octet_length(
        F.replace(raw_text, F.lit('"'))
    )
    file_error = (
        F.when(raw_text.isNull(), "missing")
        .when(F.octet_length(raw_text) == 0, "empty")
        .when(~F.is_valid_utf8(raw_text), "encoding")
        .when(quote_count % 2 == 1, "open_quote")
    )
    body = F.when(
        raw_text.startswith(_BYTE_ORDER_MARK), F.substr(raw_text, F.lit(2))
    ).otherwise(raw_text)
    trailing_newline = F.when(raw_text.endswith("\n"), "").otherwise("\r\n")
    return files.withColumn("file_fault", file_error).select(
        "version_id",
        "file_fault",
        F.when(F.isnull("file_fault"), F.concat(body, trailing_newline)).alias("text"),
    )


def _decode_with_header(files: DataFrame) -> DataFrame:
    """Like ``_decode``, adding the header's ``width`` and the 13 field indexes (``places``)."""
    expected_names = F.lit([field.header for field in FIELDS])
    header = F.col("header")
    matched_names = F.filter(
        header, lambda name: F.array_contains(expected_names, name)
    )
    header_error = F.when(
        F.sort_array(matched_names) != F.sort_array(expected_names), "header"
    )
    return (
        _decode(files)
        .withColumn("header", _fields(F.regexp_extract("text", _RECORD_PATTERN, 1)))
        .select(
            "version_id",
            "text",
            F.coalesce("file_fault", header_error).alias("file_fault"),
            F.size(header).alias("width"),
            F.transform(expected_names, lambda name: F.array_position(header, name) - 1)
            .cast("array<int>")
            .alias("places"),
        )
    )


def _parse_records(
    files: DataFrame, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into records and fields, repartitioning where needed for parallelism.

    A file is normally parsed by the task that reads it. If it is large or there are few input
    partitions, that task only splits it into records, which are then repartitioned. Pending files
    tend to cluster at the end of the queue; if this skews the input, whole files are repartitioned.
    """

    def split_records(df: DataFrame) -> DataFrame:
        lines = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1)
        return (
            decode(df)
            .select("*", F.posexplode_outer(lines).alias("record_no", "record"))
            .withColumn("record_no", F.coalesce("record_no", F.lit(0)).cast("bigint"))
            .drop("text")
        )

    def split_and_repartition(df: DataFrame) -> DataFrame:
        return spread(
            split_records(df),
            "version_id",
            F.floor(F.col("record_no") / _RECORDS_PER_CHUNK),
        )

    if has_enough_partitions(files.select("version_id")):
        is_large = F.coalesce(F.length("binary_file"), F.lit(0)) > _LARGE_FILE_BYTES
        small_files = files.filter(~is_large)
        if is_skewed(files.select("version_id")):
            small_files = spread(small_files, "version_id")
        records = split_records(small_files).union(
            split_and_repartition(files.filter(is_large))
        )
    else:
        records = split_and_repartition(files)
    record = F.col("record")
    return records.withColumns(
        {"fields": _fields(record), "has_quotes": record.contains('"')}
    )


def _fields(record: Column) -> Column:
    """Split a record into fields. Unquoted empty fields are null if it has any quotes, else ''."""

    def parse_field(raw_field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(raw_field, _QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(raw_field.contains('"'), unquoted).when(
            raw_field != "", raw_field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, parse_field)).otherwise(
        F.split(record, ";")
    )


def _with_fault(
    records: DataFrame, field_cols: list[Column], record_error: Column
) -> DataFrame:
    error = F.when(F.col("record_no") == 0, fault(F.col("file_fault"))).otherwise(
        record_error
    )
    validated_df = with_costly_columns(records, found=error)
    is_header = F.expr("record_no = 0 AS is_header")
    return validated_df.select(
        "version_id", "record_no", is_header, *field_cols, "found.*"
    )

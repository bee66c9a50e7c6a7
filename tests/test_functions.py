import itertools

import pytest
from pyspark.sql import functions as F

from termgrid.functions import clock, text
from tests import odd_tables, one_by_one

# Synthetic input strings, including deliberately malformed values.
TIMES = [*odd_tables.TIMES, *odd_tables.LOOSE_TIMES, *odd_tables.BAD_TIMES]
TIMES += ["8", "008:00", "8:0", None]
DATES = [*odd_tables.DATES, *odd_tables.BAD_DATES]
DATES += ["29/2/2024", "29/2/2100", "1/1/0000", "0/1/2026", ""]
NUMBERS = [*odd_tables.LOOSE_NUMBERS]
NUMBERS += ["2147483647", "2147483648", "-2147483648", " +5 ", "\t5", "1e3", None]
LISTS = [None, ""] + [
    "".join(chars)
    for length in range(1, 6)
    for chars in itertools.product(["a", ",", " ", "\t", "\N{EM SPACE}"], repeat=length)
]


def evaluate(spark, function, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [row[1] for row in sorted(df.select("n", function("text")).collect())]


@pytest.mark.parametrize(
    ("function", "expected", "texts"),
    [
        (clock.time_text, one_by_one.time_of, TIMES),
        (
            lambda c: clock.time_text(c, strict=True),
            lambda t: one_by_one.time_of(t, True),
            TIMES,
        ),
        (clock.date_value, one_by_one.date_of, DATES),
        (text.integer, one_by_one.integer_of, NUMBERS),
        (text.leading_integer, one_by_one.leading_integer_of, NUMBERS),
        (
            text.stated_enrollment,
            lambda t: one_by_one.leading_integer_of(t) or 0,
            NUMBERS,
        ),
        (
            text.stated_capacity,
            lambda t: one_by_one.leading_integer_of(t) or None,
            NUMBERS,
        ),
    ],
)
def test_parsers_match_reference(spark, function, expected, texts):
    assert evaluate(spark, function, texts) == [expected(value) for value in texts]


@pytest.mark.parametrize(
    ("function", "padding"),
    [(text.list_items, " "), (text.clean_list_items, one_by_one.WHITE_SPACE)],
)
def test_list_splitting_matches_reference(spark, function, padding):
    inputs = LISTS + [
        f"{space}a{space},{space}b" for space in one_by_one.WHITE_SPACE + "\x85\x1f"
    ]
    actual = [sorted(items) for items in evaluate(spark, function, inputs)]
    assert actual == [
        sorted(one_by_one.split_items(value, padding)) for value in inputs
    ]


def test_preserves_long_whitespace_runs_inside_list_items(spark):
    item = "a" + " \t" * 200_000 + "b"
    assert evaluate(spark, text.clean_list_items, [f" {item} ,  c"]) == [[item, "c"]]


def test_time_format_round_trips_for_every_second_of_day(spark):
    formatted_df = spark.range(24 * clock.HOUR).withColumn(
        "text", clock.format_seconds_as_time("id")
    )
    parsed_df = formatted_df.withColumn("digits", clock.time_to_hhmmss("text"))
    assert parsed_df.filter(
        ~clock.hhmmss_to_seconds("digits").eqNullSafe(F.col("id"))
    ).isEmpty()


def test_comparable_name_normalizes_unicode_case_and_whitespace(spark):
    names = ["AUDITO\N{COMBINING ACUTE ACCENT}RIO\xa0 1", "auditório1", "m²", None]
    assert evaluate(spark, text.comparable_name, names) == [
        "auditório1",
        "auditório1",
        "m²",
        None,
    ]

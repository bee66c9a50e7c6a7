"""Operations on classes as half-open intervals ``[starts, ends)``, in seconds since midnight.

``timeline_keys`` always lists the columns that identify a timeline, such as version, room and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import HOUR, hhmmss_to_seconds, time_to_hhmmss
from termgrid.operators.partitioning import join_lookup, with_costly_columns
from termgrid.runtime import materialize

HALF_HOUR = HOUR // 2

# A timeline's self-join is salted, with one stripe (salt bucket) per this many intervals.
_INTERVALS_PER_STRIPE = 1024
_MAX_STRIPES = 1024


def to_valid_intervals(classes: DataFrame) -> DataFrame:
    """Filter to classes with a date and a positive duration, adding ``starts`` and ``ends``."""
    dated_classes = classes.filter("class_date IS NOT NULL")
    return (
        with_costly_columns(
            dated_classes,
            starts=time_to_hhmmss("start_time"),
            ends=time_to_hhmmss("end_time"),
        )
        .filter("ends > starts")
        .withColumns(
            {"starts": hhmmss_to_seconds("starts"), "ends": hhmmss_to_seconds("ends")}
        )
    )


def explode_by_hour(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per clock ``hour`` that it overlaps."""
    return intervals.selectExpr(
        "*", f"explode(sequence(starts div {HOUR}, (ends - 1) div {HOUR})) AS hour"
    )


def half_hour_bitmap() -> Column:
    """Return a bitmap of the half hours of the day that an interval overlaps."""
    start_bit = f"int(starts div {HALF_HOUR})"
    stop_bit = f"int((ends - 1) div {HALF_HOUR}) + 1"
    return F.expr(f"shiftleft(1L, {stop_bit}) - shiftleft(1L, {start_bit})")


def sweep_intervals(
    intervals: DataFrame, timeline_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per timeline and start time, with its latest end and the ``aggregates``.

    ``reach`` is the latest end among earlier starts, or null for the first. Aggregating before the
    window limits a timeline to one row per second, regardless of how many classes it has.
    """
    preceding_window = (
        Window.partitionBy(*timeline_keys)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*timeline_keys, "starts")
        .agg(F.max("ends").alias("ends"), *aggregates)
        .withColumn("reach", F.max("ends").over(preceding_window))
    )


def running_totals(
    intervals: DataFrame, timeline_keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Sum each weight over a timeline's active intervals at every start or end ``moment``.

    ``starting`` counts the intervals that begin at that moment.
    """
    events = intervals.selectExpr(
        "*", "explode(map(starts, 1, ends, -1)) AS (moment, sign)"
    )
    deltas = (
        F.sum(weight * F.col("sign")).alias(name) for name, weight in weights.items()
    )
    cumulative_window = (
        Window.partitionBy(*timeline_keys)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.groupBy(*timeline_keys, "moment")
        .agg(F.expr("count_if(sign = 1) AS starting"), *deltas)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in weights})
    )


def contested(
    intervals: DataFrame, timeline_keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Prefilter intervals to the few timelines with multiple owners and a double-booked half hour.

    Only these can conflict. Adds the ``stripes`` count required by ``find_overlapping_bookings``.
    """
    is_double_booked = "sum(bit_count(busy)) > bit_count(bit_or(busy))"
    candidate_timelines = (
        intervals.withColumn("busy", half_hour_bitmap())
        .groupBy(*timeline_keys)
        .agg(
            F.expr(
                f"{is_double_booked} AND min({owner_col}) != max({owner_col}) AS contested"
            ),
            F.expr(
                f"least(count(*) div {_INTERVALS_PER_STRIPE} + 1, {_MAX_STRIPES}) AS stripes"
            ),
        )
        .filter("contested")
    )
    return materialize(
        join_lookup(intervals, candidate_timelines.drop("contested"), timeline_keys)
    )


def find_displaced_intervals(
    intervals: DataFrame, timeline_keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Find intervals that start while another owner holds the timeline, without enumerating pairs.

    The holder owns the latest-ending interval among those that started earlier, or among those
    that start at the same time.
    """
    candidates = contested(intervals, timeline_keys, owner_col)
    preceding_window = (
        Window.partitionBy(*timeline_keys)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    holders = (
        candidates.groupBy(*timeline_keys, "starts")
        .agg(F.max(F.struct("ends", owner_col)).alias("alongside"))
        .withColumn("before", F.max("alongside").over(preceding_window))
    )
    is_displaced = f"alongside.{owner_col} != {owner_col} OR (before.{owner_col} != {owner_col} AND before.ends > starts)"
    return (
        join_lookup(candidates, holders, [*timeline_keys, "starts"])
        .filter(is_displaced)
        .select(intervals.columns)
    )


def find_overlapping_bookings(
    intervals: DataFrame, timeline_keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Find the distinct overlaps between different owners in the output of ``contested``.

    Duplicate rows are collapsed into one booking with a ``copies`` count. Returns the timeline
    keys, the bookings as structs ``a`` (the lower owner) and ``b``, and ``overlap_seconds``. The
    self-join is binned by hour, and large timelines are salted by owner to limit skew.
    """
    booking_cols = [
        column
        for column in intervals.columns
        if column not in (*timeline_keys, "stripes")
    ]
    hourly = explode_by_hour(
        intervals.groupBy(*intervals.columns).agg(F.count("*").alias("copies"))
    )
    all_salts = F.explode(F.expr("sequence(0L, stripes - 1)"))
    owner_salt = F.pmod(F.xxhash64(owner_col), "stripes")
    booking_struct = F.struct(*booking_cols, "copies")
    a = hourly.select(
        *timeline_keys, "hour", all_salts.alias("stripe"), booking_struct.alias("a")
    )
    b = hourly.select(
        *timeline_keys, "hour", owner_salt.alias("stripe"), booking_struct.alias("b")
    )
    overlap_start = "greatest(a.starts, b.starts)"
    return (
        a.join(b, [*timeline_keys, "hour", "stripe"])
        .filter(f"a.{owner_col} < b.{owner_col} AND hour = {overlap_start} div {HOUR}")
        .selectExpr(
            *timeline_keys,
            "a",
            "b",
            f"least(a.ends, b.ends) - {overlap_start} AS overlap_seconds",
        )
        .filter("overlap_seconds > 0")
    )


def find_overlapping_row_pairs(
    intervals: DataFrame,
    timeline_keys: Sequence[str],
    owner_col: str,
    id_col: str,
    wanted: str = "true",
) -> DataFrame:
    """Find all pairs of overlapping rows with different owners whose bookings satisfy ``wanted``.

    Returns ``<id_col>_a`` (the lower id), ``<id_col>_b``, the timeline keys and
    ``overlap_seconds``.
    """
    candidates = contested(intervals, timeline_keys, owner_col)
    booking_cols = [
        column for column in intervals.columns if column not in (*timeline_keys, id_col)
    ]
    pairs = find_overlapping_bookings(
        candidates.drop(id_col), timeline_keys, owner_col
    ).filter(wanted)
    for side in "ab":
        booking_rows = candidates.select(
            *timeline_keys, *booking_cols, F.col(id_col).alias(f"id_{side}")
        )
        keyed_pairs = pairs.withColumns(
            {column: F.col(f"{side}.{column}") for column in booking_cols}
        )
        pairs = keyed_pairs.join(booking_rows, [*timeline_keys, *booking_cols])
    return pairs.selectExpr(
        f"least(id_a, id_b) AS {id_col}_a",
        f"greatest(id_a, id_b) AS {id_col}_b",
        *timeline_keys,
        "overlap_seconds",
    )

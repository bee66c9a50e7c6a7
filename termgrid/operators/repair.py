"""Reschedule weekly series that have a quality issue or a scheduling conflict.

Each term of a version is a weekly timetable. A *series* is the set of classes of one shift and term
that share a room, weekday and time. It is moved as a unit and keeps its weeks. A slot is available
if the room is suitable and both the room and the students are free at that time in every week of
the term. Vacated slots stay blocked, so planners can apply any subset of the moves.

Times are encoded as half-hour bitmaps, and rooms as the bitmap words described in ``vacancies``.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import (
    CLOSING_SECONDS,
    OPENING_SECONDS,
    format_seconds_as_time,
    week_start,
)
from termgrid.operators import vacancies
from termgrid.operators.intervals import (
    HALF_HOUR,
    find_displaced_intervals,
    half_hour_bitmap,
)
from termgrid.operators.partitioning import (
    join_lookup,
    spread,
    union_all,
    with_costly_columns,
)
from termgrid.operators.rules import RULES, UNWANTED_START, UNWANTED_WEEKDAY
from termgrid.runtime import run_concurrently, materialize, scratch_tables

SERIES_KEY = ["version_id", "term", "shift_id", "series"]

# Problems that can only be resolved by changing rooms.
ROOM_PROBLEMS_EXPR = "array('overcrowded', 'inadequate')"

_PROBLEMS = [*RULES, "room_clash", "group_clash"]
_TERM_KEY = ["version_id", "term"]
_DAY_KEY = [*_TERM_KEY, "weekday"]
_TIME_COLUMNS = ["weekday", "starts", "ends"]

# Sentinel word for series without a room. It holds one placeholder room that is never booked.
_NO_ROOM = -(2**63)

# Deterministic ordering used to resolve all conflicts between competing series.
_PRIORITY_EXPR = "(xxhash64(shift_id, series), shift_id, series)"

_log = logging.getLogger(__name__)


def with_series(classes: DataFrame, shift_members: DataFrame) -> DataFrame:
    """Add ``term``, ``weekday``, ``series`` and ``attendees`` to each timed class.

    ``attendees`` holds hashes of the student groups in the shift's ``members`` column, or a hash
    of the shift id if the shift has no groups.
    """
    offset_week_start = F.add_months(week_start("class_date"), -1)
    group_hashes_expr = "transform(members, name -> xxhash64(name))"
    return (
        classes.join(shift_members, "shift_id", "left")
        .withColumn("weekday", F.weekday("class_date"))
        .withColumns(
            {
                "term": F.year(offset_week_start) * 2
                + (F.month(offset_week_start) > 6).cast("int"),
                "series": F.xxhash64(*_TIME_COLUMNS, "room_id"),
                "attendees": F.expr(
                    f"if(size(members) > 0, {group_hashes_expr}, array(xxhash64(shift_id)))"
                ),
            }
        )
        .drop("members")
    )


def summarize_series(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per series with its ``problems`` and its requirements for a new slot.

    ``classes`` must include the quality rule flags. When two series conflict, only one is flagged.
    """
    resource_usage = classes.selectExpr(
        *SERIES_KEY,
        "class_date",
        "starts",
        "ends",
        "posexplode(concat(array(room_id), attendees)) AS (place, resource)",
    ).selectExpr(
        "* EXCEPT (place)", "place = 0 AS room_clash", "place > 0 AS group_clash"
    )
    resource_day_key = ["version_id", "room_clash", "resource", "class_date"]
    conflicts = find_displaced_intervals(
        resource_usage.filter("resource IS NOT NULL"), resource_day_key, "shift_id"
    )
    requested_features = classes.join(
        links.filter("feature_type = 'requested'"), "schedule_id"
    )
    problems_expr = ", ".join(
        f"if(bool_or({problem}), '{problem}', NULL)" for problem in _PROBLEMS
    )
    series_columns = [*_TIME_COLUMNS, "room_id", "enrollment", "attendees"]
    return (
        union_all(
            [classes, conflicts, requested_features.select(*SERIES_KEY, "feature_id")]
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *(F.any_value(column, True).alias(column) for column in series_columns),
            F.bool_or(F.col("weekday_name").eqNullSafe(UNWANTED_WEEKDAY)).alias(
                "saturday"
            ),
            F.sort_array(F.collect_set("feature_id")).alias("features"),
            F.expr(f"array_compact(array({problems_expr})) AS problems"),
        )
    )


def choose_moves(
    series: DataFrame, room_bits: DataFrame, feature_bitmaps: DataFrame
) -> DataFrame:
    """Choose a new ``weekday``, ``starts``, ``ends`` and ``room_id`` for series with problems.

    In each iteration, every pending series bids for its least disruptive available slot. Series
    competing for the same free rooms are allocated one each. If bids still need the same room or
    student group in the same half hour, only one is accepted and booked. A series initially tries
    other times only in its most promising bitmap words. If that cannot resolve all its problems,
    it searches every word before accepting a partial fix. Iteration stops when no series has an
    available slot left.
    """
    spark = series.sparkSession
    series_with_bits = series.join(
        room_bits.drop("capacity"), ["version_id", "room_id"], "left"
    ).withColumns(
        {
            "word": F.expr(f"coalesce(word, {_NO_ROOM}L)"),
            "bit": F.expr("coalesce(bit, 1L)"),
        }
    )
    with scratch_tables(spark) as checkpoint:
        existing_bookings, pending = run_concurrently(
            spark,
            lambda: checkpoint(
                series_with_bits.select(
                    *SERIES_KEY, *_TIME_COLUMNS, "word", "bit", "attendees"
                )
            ),
            lambda: checkpoint(
                _with_allowed_rooms(
                    series_with_bits.filter("size(problems) > 0"),
                    room_bits,
                    feature_bitmaps,
                )
            ),
        )
        moves = []
        for iteration in itertools.count():
            terms = pending.select(*_TERM_KEY).distinct()
            bookings = join_lookup(
                union_all([existing_bookings, *moves]), terms, _TERM_KEY, "left_semi"
            )
            bids = checkpoint(
                _select_bids(_find_available_slots(pending, bookings), iteration)
            )
            allocations = _allocate_rooms(bids, iteration)
            moves.append(
                checkpoint(
                    allocations.join(
                        _find_outbid_series(allocations), SERIES_KEY, "left_anti"
                    )
                )
            )
            pending = checkpoint(_update_pending_series(pending, bids, moves[-1]))
            if pending.isEmpty():
                _log.info("Settled all moves in %d turns", iteration + 1)
                break
        all_moves = union_all(moves).join(
            room_bits, [*vacancies.BITMAP_WORD_KEY, "bit"], "left"
        )
        return materialize(all_moves.select(*SERIES_KEY, *_TIME_COLUMNS, "room_id"))


def _with_allowed_rooms(
    flagged_series: DataFrame, room_bits: DataFrame, feature_bitmaps: DataFrame
) -> DataFrame:
    """Return the allowed ``rooms`` and the current room's bit (``own``) per series and word.

    A series may stay in an unsuitable room if a new time could resolve one of its other problems.
    """
    has_room_problem = F.expr(f"arrays_overlap(problems, {ROOM_PROBLEMS_EXPR})")
    flagged_series = flagged_series.withColumn("badly_housed", has_room_problem)
    can_keep_room = f"size(array_except(problems, {ROOM_PROBLEMS_EXPR})) > 0"
    room_requests = flagged_series.filter("room_id IS NOT NULL OR badly_housed").drop(
        "word", "bit"
    )
    suitable_rooms = vacancies.match_suitable_rooms(
        room_requests.select(*vacancies.PROFILE_KEY).distinct(),
        room_bits,
        feature_bitmaps,
    )
    allowed_rooms = (
        room_requests.join(suitable_rooms, vacancies.PROFILE_KEY)
        .selectExpr(*SERIES_KEY, "word", "rooms", "0L AS own")
        .union(
            flagged_series.selectExpr(*SERIES_KEY, "word", "0L AS rooms", "bit AS own")
        )
        .groupBy(*SERIES_KEY, "word")
        .agg(F.bit_or("own").alias("own"), F.bit_or("rooms").alias("rooms"))
    )
    preferred_words = allowed_rooms.groupBy(*SERIES_KEY).agg(
        F.expr(
            "max_by(word, (own = 0, bit_count(rooms), xxhash64(shift_id, word))) AS richest"
        ),
        F.expr("count_if(own = 0) > 1 AS narrowed"),
    )
    return (
        allowed_rooms.join(
            flagged_series.drop("word").join(preferred_words, SERIES_KEY), SERIES_KEY
        )
        .selectExpr(
            *SERIES_KEY,
            "word",
            "own",
            f"if({can_keep_room}, rooms | own, rooms & ~own) AS rooms",
            "own != 0 OR word = richest AS any_time",
            "narrowed",
            "badly_housed",
            f"struct({', '.join(_TIME_COLUMNS)}) AS old",
            "attendees",
            "saturday",
            "NOT array_contains(problems, 'group_clash') AS may_keep_time",
        )
        .filter("rooms != 0")
    )


def _update_pending_series(
    pending: DataFrame, bids: DataFrame, accepted_moves: DataFrame
) -> DataFrame:
    """Retry outbid series, and widen the search to the remaining words for series with no bid."""
    return (
        pending.join(accepted_moves, SERIES_KEY, "left_anti")
        .join(bids.selectExpr(*SERIES_KEY, "true AS lost"), SERIES_KEY, "left")
        .filter("lost OR narrowed")
        .withColumn("any_time", F.expr("any_time OR lost IS NULL"))
        .withColumn("narrowed", F.expr("narrowed AND lost IS NOT NULL"))
        .drop("lost")
    )


def _find_available_slots(pending: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find start times with free rooms for each series, on its current day or Monday to Friday."""
    weekdays_expr = (
        "array_union(array(old.weekday), if(any_time, sequence(0, 4), array()))"
    )
    other_starts_expr = f"if(any_time, sequence({OPENING_SECONDS}, {CLOSING_SECONDS}, {HALF_HOUR}), array())"
    can_attend = f"starts >= {OPENING_SECONDS} AND ends <= {CLOSING_SECONDS} AND during & nvl(students_busy, 0) = 0"
    is_saturday = F.expr("saturday AND weekday = old.weekday")
    is_unwanted = is_saturday & (format_seconds_as_time("starts") == UNWANTED_START)
    free_rooms = F.expr(
        "aggregate(nvl(rooms_busy, array()), rooms, "
        "(free, busy) -> if(busy.during & during = 0, free, free & ~busy.rooms))"
    )
    return (
        pending.selectExpr("*", f"explode({weekdays_expr}) AS weekday")
        .join(_student_occupancy(pending, bookings), [*SERIES_KEY, "weekday"], "left")
        .transform(join_lookup, _room_occupancy(bookings), [*_DAY_KEY, "word"], "left")
        .withColumn(
            "rooms_busy", F.expr("filter(rooms_busy, busy -> busy.rooms & rooms != 0)")
        )
        .transform(spread, *SERIES_KEY)
        .selectExpr(
            "*",
            f"explode(array_union(array(old.starts), {other_starts_expr})) AS starts",
        )
        .selectExpr(
            "*",
            "starts + old.ends - old.starts AS ends",
            "weekday = old.weekday AND starts = old.starts AS same_time",
        )
        .withColumn("during", half_hour_bitmap())
        .filter(F.expr(f"if(same_time, may_keep_time, {can_attend})") & ~is_unwanted)
        .transform(with_costly_columns, free=free_rooms)
        .filter("free != 0")
    )


def _room_occupancy(bookings: DataFrame) -> DataFrame:
    """Collect the booked ``rooms`` and their half-hour bitmaps (``during``) per day and word."""
    return (
        bookings.filter(f"word != {_NO_ROOM}L")
        .groupBy(*_DAY_KEY, "word", half_hour_bitmap().alias("during"))
        .agg(F.bit_or("bit").alias("rooms"))
        .groupBy(*_DAY_KEY, "word")
        .agg(F.expr("collect_list((during, rooms)) AS rooms_busy"))
    )


def _student_occupancy(pending: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the half hours in which any attendee is booked, per pending series and weekday."""
    attendee_key = ["version_id", "term", "attendee"]
    attendee_occupancy = (
        bookings.selectExpr("*", "explode(attendees) AS attendee")
        .groupBy(*attendee_key, "weekday")
        .agg(F.bit_or(half_hour_bitmap()).alias("during"))
    )
    return (
        pending.filter("any_time")
        .selectExpr(*SERIES_KEY, "explode(attendees) AS attendee")
        .transform(join_lookup, attendee_occupancy, attendee_key)
        .groupBy(*SERIES_KEY, "weekday")
        .agg(F.bit_or("during").alias("students_busy"))
    )


def _select_bids(slots: DataFrame, iteration: int) -> DataFrame:
    """Select one slot per series, preferring a full fix, then the same time, day and room.

    The first iteration breaks ties by nearest start time. Later iterations break them by hash so
    that outbid series do not all collide again. Each bid holds the ``best`` rooms at its time. A
    series does not bid for a partial fix while it still has words to search.
    """
    best_rooms_expr = "nvl(nullif(free & if(badly_housed, ~own, own), 0), free) AS best"
    is_partial_fix = "badly_housed AND best = own"
    sort_keys = [
        is_partial_fix,
        "NOT same_time",
        "weekday != old.weekday",
        "best != own",
        "0" if iteration else "abs(starts - old.starts)",
        f"xxhash64(shift_id, series, weekday, starts, word, {iteration})",
    ]
    # A series that keeps its time already has its attendees booked for that slot.
    slot_fields = (
        "weekday, starts, ends, word, best, if(same_time, NULL, attendees) AS attendees"
    )
    return (
        slots.selectExpr("*", best_rooms_expr)
        .filter(f"NOT (narrowed AND {is_partial_fix})")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                f"min_by(struct({slot_fields}), struct({', '.join(sort_keys)})) AS place"
            )
        )
        .select(*SERIES_KEY, "place.*")
    )


def _allocate_rooms(bids: DataFrame, iteration: int) -> DataFrame:
    """Assign a distinct room ``bit`` to each bid for the same rooms and time, until none are left.

    The first iteration starts at the smallest room; later iterations start at a hashed offset.
    """
    partition_columns = [*_DAY_KEY, "word", "starts", "ends", "best"]
    rank = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(F.expr(_PRIORITY_EXPR))
    )
    room_count = F.bit_count("best")
    offset = (
        F.pmod(F.xxhash64(*partition_columns, F.lit(iteration)), room_count)
        if iteration
        else F.lit(0)
    )
    return (
        bids.withColumn("rank", rank)
        .filter(
            (F.col("rank") <= vacancies.ROOMS_PER_WORD) & (F.col("rank") <= room_count)
        )
        .withColumn(
            "bit",
            vacancies.nth_set_bit(
                F.col("best"), (F.col("rank") - 1 + offset) % room_count
            ),
        )
        .drop("best", "rank")
    )


def _find_outbid_series(bids: DataFrame) -> DataFrame:
    """Find series that lose a room or student group in any half hour, by hash-based priority."""
    room_hash_expr = f"if(word = {_NO_ROOM}L, NULL, xxhash64(word, bit))"
    resource_requests = (
        bids.selectExpr(
            "*",
            f"explode(array_append(nvl(attendees, array()), {room_hash_expr})) AS resource",
        )
        .filter("resource IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            "weekday",
            "resource",
            f"explode(sequence(starts div {HALF_HOUR}, (ends - 1) div {HALF_HOUR})) AS half_hour",
            f"{_PRIORITY_EXPR} AS priority",
        )
    )
    resource_slot_key = [*_DAY_KEY, "resource", "half_hour"]
    conflicts = (
        resource_requests.groupBy(*resource_slot_key)
        .agg(F.min("priority").alias("winner"), F.count("*").alias("bids"))
        .filter("bids > 1")
    )
    return (
        join_lookup(resource_requests, conflicts, resource_slot_key)
        .filter("priority != winner")
        .select(*SERIES_KEY)
    )

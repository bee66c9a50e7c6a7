"""Find and assign available rooms for the classes of a version.

Bitmaps avoid joining classes to individual rooms. A version's rooms are sorted by ascending
capacity and packed into 64-bit *words*, and each set of rooms (large enough, equipped, booked) is
stored as one bitmap per word. Combining the three bitmaps gives a class's available rooms, and the
lowest set bit is the smallest room that fits. Identical requirements are evaluated only once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.operators.intervals import explode_by_hour
from termgrid.operators.partitioning import (
    join_lookup,
    union_all,
    with_group_row_numbers,
)
from termgrid.runtime import materialize, scratch_tables

BITMAP_WORD_KEY = ["version_id", "word"]
SPAN_KEY = ["version_id", "class_date", "starts", "ends"]
PROFILE_KEY = ["version_id", "enrollment", "features"]
REQUIREMENT_KEY = [*SPAN_KEY, "enrollment", "features"]

ROOMS_PER_WORD = 64


def assign_room_bits(classes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each ``room_id`` a version uses, with its ``capacity``, ``word`` and ``bit``."""
    used_rooms = (
        classes.select("version_id", "room_id")
        .dropna()
        .distinct()
        .join(rooms.select("room_id", "capacity"), "room_id", "left")
    )
    return materialize(
        with_group_row_numbers(
            used_rooms, "place", ["version_id"], ["capacity", "room_id"]
        ).selectExpr(
            "version_id",
            "room_id",
            "capacity",
            f"place div {ROOMS_PER_WORD} AS word",
            f"shiftleft(1L, int(place % {ROOMS_PER_WORD})) AS bit",
        )
    )


def build_feature_bitmaps(
    classes: DataFrame, links: DataFrame, room_bits: DataFrame
) -> DataFrame:
    """Map each feature to the rooms where a class has a ``real`` link to it, per bitmap word."""
    return (
        classes.join(links.filter("feature_type = 'real'"), "schedule_id")
        .select("version_id", "room_id", "feature_id")
        .distinct()
        .join(room_bits, ["version_id", "room_id"])
        .groupBy(*BITMAP_WORD_KEY, "feature_id")
        .agg(F.bit_or("bit").alias("rooms"))
        .groupBy(*BITMAP_WORD_KEY)
        .agg(F.expr("map_from_entries(collect_list((feature_id, rooms))) AS equipment"))
    )


def match_rooms_by_capacity(profiles: DataFrame, room_bits: DataFrame) -> DataFrame:
    """Join each profile to every ``word`` with ``rooms`` large enough for its ``enrollment``."""
    rooms_by_word = room_bits.groupBy(*BITMAP_WORD_KEY).agg(
        F.expr("collect_list((capacity, bit)) AS members")
    )
    capacity_mask_expr = "aggregate(members, 0L, (fit, r) -> fit | if(r.capacity >= enrollment, r.bit, 0))"
    return (
        join_lookup(profiles, rooms_by_word, "version_id")
        .filter("array_max(members.capacity) >= enrollment")
        .selectExpr(*profiles.columns, "word", f"{capacity_mask_expr} AS rooms")
    )


def match_suitable_rooms(
    profiles: DataFrame, room_bits: DataFrame, feature_bitmaps: DataFrame
) -> DataFrame:
    """Apply ``match_rooms_by_capacity`` and keep rooms with all of a profile's ``features``."""
    feature_mask_expr = (
        "aggregate(features, rooms, (fit, id) -> fit & coalesce(equipment[id], 0L))"
    )
    return (
        join_lookup(
            match_rooms_by_capacity(profiles, room_bits),
            feature_bitmaps,
            BITMAP_WORD_KEY,
            "left",
        )
        .selectExpr(*profiles.columns, "word", f"{feature_mask_expr} AS rooms")
        .filter("rooms != 0")
    )


def build_room_bookings(classes: DataFrame, room_bits: DataFrame) -> DataFrame:
    """Return the time span of each class that has a room, with the room's ``word`` and ``bit``."""
    return classes.join(room_bits, ["version_id", "room_id"]).select(
        *SPAN_KEY, "word", "bit"
    )


def exclude_booked_rooms(
    candidates: DataFrame, spans: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Remove ``rooms`` booked during each candidate's span, and drop candidates with none left.

    ``spans`` must include every span that occurs in ``candidates``.
    """
    hourly_bookings = explode_by_hour(
        bookings.groupBy(*SPAN_KEY, "word").agg(F.bit_or("bit").alias("busy"))
    )
    hourly_bookings = hourly_bookings.withColumnsRenamed(
        {"starts": "busy_from", "ends": "busy_until"}
    )
    booked_rooms = (
        explode_by_hour(spans.select(*SPAN_KEY).distinct())
        .join(hourly_bookings, ["version_id", "class_date", "hour"])
        .filter("starts < busy_until AND busy_from < ends")
        .groupBy(*SPAN_KEY, "word")
        .agg(F.bit_or("busy").alias("busy"))
    )
    return (
        join_lookup(candidates, booked_rooms, [*SPAN_KEY, "word"], "left")
        .withColumn("rooms", F.expr("rooms & ~coalesce(busy, 0L)"))
        .filter("rooms != 0")
        .drop("busy")
    )


def with_best_vacancy(
    classes: DataFrame,
    room_bits: DataFrame,
    feature_bitmaps: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Add the number of ``candidates`` and the ``best`` room, a struct of capacity and room id.

    ``classes`` must have the ``REQUIREMENT_KEY`` columns. Each class is evaluated independently,
    assuming no other class moves.
    """
    requirements = classes.select(*REQUIREMENT_KEY).distinct()
    candidates = requirements.join(
        match_suitable_rooms(
            classes.select(*PROFILE_KEY).distinct(), room_bits, feature_bitmaps
        ),
        PROFILE_KEY,
    )
    best_vacancies = (
        exclude_booked_rooms(candidates, classes, bookings)
        .withColumn("bit", lowest_set_bit(F.col("rooms")))
        .join(room_bits, [*BITMAP_WORD_KEY, "bit"])
        .groupBy(*REQUIREMENT_KEY)
        .agg(
            F.sum(F.bit_count("rooms")).alias("candidates"),
            F.min(F.struct("capacity", "room_id")).alias("best"),
        )
    )
    return join_lookup(classes, best_vacancies, REQUIREMENT_KEY, "left").fillna(
        0, "candidates"
    )


def assign_rooms(
    classes: DataFrame, room_bits: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Assign classes to vacant rooms with enough capacity until no more can be assigned.

    Returns the ``schedule_id`` and new ``room_id`` of each assigned class. In each iteration, every
    pending class bids for one bitmap word, and rooms are allocated greedily per word and day. Words
    hold disjoint sets of rooms, so they are processed in parallel. Every word with a bid assigns at
    least one class, and iteration stops only when no pending class has a vacant room left.
    """
    requirement_key = [*SPAN_KEY, "enrollment"]
    pending = classes.select("schedule_id", *requirement_key)
    requirements = pending.select(*requirement_key).distinct()
    capacity_matches = match_rooms_by_capacity(
        requirements.select("version_id", "enrollment").distinct(), room_bits
    )
    candidates = exclude_booked_rooms(
        requirements.join(capacity_matches, ["version_id", "enrollment"]),
        requirements,
        bookings,
    )
    with scratch_tables(classes.sparkSession) as checkpoint:
        candidates, assignments = checkpoint(candidates), []
        for iteration in itertools.count():
            bids = checkpoint(
                _select_bids(pending, candidates, requirement_key, iteration)
            )
            assignments.append(checkpoint(_allocate_rooms(bids)))
            pending = bids.join(assignments[-1], "schedule_id", "left_anti").select(
                pending.columns
            )
            candidates = candidates.join(
                pending.select(*requirement_key).distinct(), requirement_key
            )
            candidates = checkpoint(
                exclude_booked_rooms(candidates, candidates, assignments[-1])
            )
            if candidates.isEmpty():
                break
        moves = union_all(assignments).join(room_bits, [*BITMAP_WORD_KEY, "bit"])
        return materialize(moves.select("schedule_id", "room_id"))


def nth_set_bit(bitmap: Column, n: Column) -> Column:
    """Isolate the ``n``-th lowest set bit of a bitmap, counting from zero."""
    steps = F.array_repeat(F.lit(0), n.cast("int"))
    return lowest_set_bit(
        F.aggregate(
            steps, bitmap, lambda bits, _: bits.bitwiseXOR(lowest_set_bit(bits))
        )
    )


def lowest_set_bit(bitmap: Column) -> Column:
    """Isolate the lowest set bit of a bitmap.

    If only the sign bit is set, negation overflows and the bitmap itself is returned.
    """
    return bitmap.bitwiseAND(F.coalesce(F.try_subtract(F.lit(0), bitmap), bitmap))


def _select_bids(
    pending: DataFrame,
    candidates: DataFrame,
    requirement_key: list[str],
    iteration: int,
) -> DataFrame:
    """Select one candidate word per class by hash, to spread similar classes across words."""
    choices = candidates.groupBy(*requirement_key).agg(
        F.expr("sort_array(collect_list((word, rooms))) choices")
    )
    choice_expr = (
        f"choices[int(pmod(xxhash64(schedule_id, {iteration}), size(choices)))] AS pick"
    )
    bids = join_lookup(pending, choices, requirement_key).selectExpr("*", choice_expr)
    return bids.select(*pending.columns, "pick.*")


def _allocate_rooms(bids: DataFrame) -> DataFrame:
    """Assign each bid its smallest free room, starting with the bids that have the fewest choices.

    Bids for the same rooms and span cannot share a room, so at most ``ROOMS_PER_WORD`` of them can
    succeed. Dropping the rest bounds the queue size without changing the result.
    """

    def allocate_room(assignments: Column, bid: Column) -> Column:
        overlapping = F.filter(
            assignments,
            lambda other: (other["starts"] < bid["ends"])
            & (bid["starts"] < other["ends"]),
        )
        free_rooms = F.aggregate(
            overlapping,
            bid["rooms"],
            lambda rooms, other: rooms.bitwiseAND(F.bitwise_not(other["bit"])),
        )
        assignment = F.struct(
            *(bid[name].alias(name) for name in ("schedule_id", "starts", "ends")),
            lowest_set_bit(free_rooms).alias("bit"),
        )
        return F.when(
            free_rooms != 0, F.array_append(assignments, assignment)
        ).otherwise(assignments)

    queue = F.expr(
        "sort_array(collect_list(struct("
        "bit_count(rooms) AS choices, -bigint(enrollment) AS size, schedule_id, starts, ends, rooms"
        ")))"
    )
    empty_assignments = F.array().cast(
        "array<struct<schedule_id bigint, starts int, ends int, bit bigint>>"
    )
    bid_window = Window.partitionBy(*SPAN_KEY, "word", "rooms").orderBy(
        F.desc("enrollment"), "schedule_id"
    )
    return (
        bids.withColumn("place", F.row_number().over(bid_window))
        .filter(F.col("place") <= ROOMS_PER_WORD)
        .groupBy(*BITMAP_WORD_KEY, "class_date")
        .agg(queue.alias("queue"))
        .select(
            *BITMAP_WORD_KEY,
            "class_date",
            F.inline(F.aggregate("queue", empty_assignments, allocate_room)),
        )
    )

"""Check placement invariants by brute force, since more than one assignment can be valid."""

import datetime
import logging

import pytest

from termgrid.operators.vacancies import assign_room_bits
from termgrid.plans.repair import repair_timetable
from termgrid.plans.rooms import reassign_overcrowded_classes
from termgrid.statements import with_shared_views
from tests.tables import connect, to_dicts, write_tables

MONDAY = datetime.date(2025, 10, 6)

SUITABLE_ROOMS_CTE = """
    suits AS (
        SELECT c.schedule_id, version_id, c.class_date, c.starts, c.ends, r.room_id
        FROM timed c JOIN (SELECT DISTINCT version_id, room_id, capacity FROM timed) r
            USING (version_id)
        WHERE c.overcrowded AND r.capacity >= c.enrollment AND NOT EXISTS (
            SELECT 1 FROM timed t
            WHERE (t.version_id, t.room_id, t.class_date) = (c.version_id, r.room_id, c.class_date)
                AND t.starts < c.ends AND c.starts < t.ends
        )
    ),
    moved AS (
        SELECT schedule_id, t.version_id, class_date, starts, ends, new_room_id AS room_id
        FROM result JOIN timed t USING (schedule_id) WHERE new_room_id IS NOT NULL
    )
"""
REASSIGNMENT_VIOLATION_QUERIES = {
    "a class is missing or not overcrowded": """
        SELECT * FROM result FULL JOIN (FROM timed WHERE overcrowded) t USING (schedule_id)
        WHERE (result.version_id, result.enrollment, old_room_id)
            IS DISTINCT FROM (t.version_id, t.enrollment, t.room_id)""",
    "a room does not suit": "SELECT * FROM moved ANTI JOIN suits USING (schedule_id, room_id)",
    "two moves collide": """
        SELECT * FROM moved a JOIN moved b USING (version_id, room_id, class_date)
        WHERE a.schedule_id < b.schedule_id AND a.starts < b.ends AND b.starts < a.ends""",
    "a class could still move": """
        SELECT * FROM suits s ANTI JOIN moved USING (schedule_id) WHERE NOT EXISTS (
            SELECT 1 FROM moved m
            WHERE (m.version_id, m.room_id, m.class_date) = (s.version_id, s.room_id, s.class_date)
                AND m.starts < s.ends AND s.starts < m.ends)""",
}

PROPOSAL_CTE = """
    proposed AS (
        SELECT result.*, b.seconds AS starts, e.seconds AS ends, change <> 'none' AS moved
        FROM result JOIN times b ON b.text = start_time JOIN times e ON e.text = end_time
        WHERE class_date IS NOT NULL AND e.seconds > b.seconds
    ),
    claims AS (
        SELECT *, 'room ' || room_id AS needed FROM proposed
        UNION ALL
        SELECT proposed.*, 'group ' || member_group
        FROM proposed JOIN shifts USING (shift_id) JOIN group_members USING (class_group_id)
    )
"""
REPAIR_VIOLATION_QUERIES = {
    "a class is lost, or changed without saying so": """
        SELECT * FROM result r FULL JOIN processed p USING (schedule_id)
        WHERE (change <> 'none')
            IS DISTINCT FROM ((r.room_id, r.weekday_id, r.class_date, r.start_time, r.end_time)
                IS DISTINCT FROM (p.room_id, p.weekday_id, p.class_date, p.start_time, p.end_time))
    """,
    "a move solves nothing": """
        SELECT * FROM proposed WHERE moved AND len(problems_left) >= len(problems)""",
    "an issue is overlooked": """
        SELECT * FROM result JOIN timed USING (schedule_id)
        WHERE len(problems) = 0 AND (overcrowded OR inadequate OR unwanted)""",
    "a class leaves its week or changes its length": """
        SELECT * FROM proposed p JOIN timed t USING (schedule_id)
        WHERE p.ends - p.starts <> t.ends - t.starts
            OR date_trunc('week', p.class_date) <> date_trunc('week', t.class_date)""",
    "a class moves out of opening hours": """
        SELECT * FROM proposed
        WHERE change LIKE '%time' AND (starts < 8 * 3600 OR ends > 22 * 3600)""",
    "a class is overcrowded or unwanted without saying so": """
        SELECT * FROM proposed LEFT JOIN shifts USING (shift_id)
        LEFT JOIN class_rooms USING (room_id) LEFT JOIN weekdays w USING (weekday_id)
        WHERE (enrollment > capacity AND 'overcrowded' NOT IN problems_left)
            OR (w.name = 'Sábado' AND starts = 8 * 3600 AND 'unwanted' NOT IN problems_left)""",
    "a new room lacks a requested feature": """
        SELECT version_id, room_id, feature_id FROM proposed JOIN links USING (schedule_id)
        WHERE change LIKE 'room%' AND feature_type = 'requested'
        EXCEPT
        SELECT version_id, room_id, feature_id FROM timed JOIN links USING (schedule_id)
        WHERE feature_type = 'real'""",
    "a move causes a clash": """
        SELECT * FROM claims a JOIN claims b USING (version_id, class_date, needed)
        WHERE a.moved AND (a.change LIKE '%time' OR needed LIKE 'room %')
            AND a.shift_id <> b.shift_id AND a.starts < b.ends AND b.starts < a.ends""",
}


def find_violations(input_dir, result_df, ctes, violation_queries):
    connection = connect(input_dir)
    connection.register("result", result_df.toArrow())
    return [
        violation
        for violation, query in violation_queries.items()
        if connection.sql(with_shared_views(f"WITH {ctes} {query}")).fetchall()
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write 700 classes in overlapping time slots, competing for 150 rooms (three bitmap words)."""
    time_slots = [
        ("09:00:00", "11:00:00"),
        ("10:00:00", "12:00:00"),
        ("11:00:00", "13:00:00"),
    ]
    competing_classes = [
        (n, 1, 1 + n % 40, 0, 1, *time_slots[n % 3], MONDAY) for n in range(700)
    ]
    evening_classes = [
        (1000 + n, 1, 99, n, 1, "20:00:00", "21:00:00", MONDAY) for n in range(1, 151)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        schedule_versions=[(1, "processed")],
        shifts=[
            (n, f"T{n}", 1, n, 20 + n if n < 99 else 1) for n in [*range(1, 41), 99]
        ],
        class_groups=[(n, f"G{n % 25}") for n in range(1, 41)],
        class_rooms=[(n, f"R{n}", 10 + n) for n in range(151)],
        schedules=competing_classes + evening_classes,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "crowded_dir"])
def test_reassignment_satisfies_invariants(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = reassign_overcrowded_classes(spark, input_dir)
    assert not result_df.filter("new_room_id IS NOT NULL").isEmpty()
    assert (
        find_violations(
            input_dir, result_df, SUITABLE_ROOMS_CTE, REASSIGNMENT_VIOLATION_QUERIES
        )
        == []
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_repair_satisfies_invariants_and_resolves_most_problems(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = repair_timetable(spark, input_dir)
    assert (
        find_violations(input_dir, result_df, PROPOSAL_CTE, REPAIR_VIOLATION_QUERIES)
        == []
    )
    before, after = result_df.selectExpr(
        "sum(size(problems))", "sum(size(problems_left))"
    ).first()
    assert after < before / 2


def test_repair_searches_all_candidate_rooms(spark, tmp_path):
    weekdays = [MONDAY + datetime.timedelta(day) for day in range(5)]
    booked_rooms = [100_000, 100_001]
    free_room = 200_000
    classes = [
        (1, 1, "09:00:00", "10:00:00", MONDAY),
        (2, free_room, "08:00:00", "22:00:00", MONDAY),
    ]
    classes += [
        (room, room, "08:00:00", "22:00:00", day)
        for room in booked_rooms
        for day in weekdays
    ]
    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed")],
        class_rooms=[
            (1, "Small", 10),
            *((room, "Large", 50) for room in [*booked_rooms, free_room]),
        ],
        shifts=[(1, "Big", 1, 1, 30)],
        schedules=[(n, 1, *c[:2], None, *c[2:]) for n, c in enumerate(classes)],
    )
    moved = repair_timetable(spark, input_dir).filter("change != 'none'").collect()
    assert [(row.shift_id, row.room_id, row.change) for row in moved] == [
        (1, free_room, "room_and_time")
    ]


@pytest.mark.parametrize(("full_rooms", "id_step"), [(2, 1), (2, 100_000), (200, 1)])
def test_repair_prefers_move_that_resolves_both_problems(
    spark, tmp_path, full_rooms, id_step
):
    days = [MONDAY + datetime.timedelta(day) for day in range(6)]
    *booked_rooms, free_room = (2 + n * id_step for n in range(full_rooms + 1))
    classes = [(1, 1, 6, "08:00:00", "09:00:00", days[5])]
    classes += [(free_room, free_room, None, "08:00:00", "22:00:00", days[5])]
    classes += [
        (room, room, None, "08:00:00", "22:00:00", day)
        for room in booked_rooms
        for day in days
    ]
    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed")],
        weekdays=[(6, "Sábado", "Sáb")],
        class_rooms=[
            (1, "Small", 10),
            *((room, "Large", 50) for room in [*booked_rooms, free_room]),
        ],
        shifts=[(1, "Big", 1, 1, 30)],
        schedules=[(n, 1, *placement) for n, placement in enumerate(classes)],
    )
    (moved,) = repair_timetable(spark, input_dir).filter("change != 'none'").collect()
    assert moved.problems == ["overcrowded", "unwanted"]
    assert (moved.room_id, moved.problems_left) == (free_room, [])


def test_repair_converges_in_few_iterations_under_contention(
    spark, crowded_dir, caplog
):
    with caplog.at_level(logging.INFO, "termgrid.operators.repair"):
        result_df = repair_timetable(spark, crowded_dir)
    assert (
        find_violations(crowded_dir, result_df, PROPOSAL_CTE, REPAIR_VIOLATION_QUERIES)
        == []
    )
    (iterations,) = next(
        record.args for record in caplog.records if "turns" in record.msg
    )
    assert iterations <= 4


def test_room_bits_are_densely_packed_for_sparse_ids(spark):
    rooms_df = spark.range(640).selectExpr(
        "1L version_id", "id * 65536 room_id", "id % 90 capacity"
    )
    rooms_per_word_df = assign_room_bits(rooms_df, rooms_df).groupBy("word").count()
    assert sorted(rooms_per_word_df.collect()) == [(word, 64) for word in range(10)]


def test_many_competing_classes_are_assigned_in_global_order(spark, tmp_path):
    enrollments = {schedule_id: 11 + schedule_id % 3 for schedule_id in range(1500)}
    evening_classes = [
        (2000 + n, 1, 99, n, 1, "20:00:00", "21:00:00", MONDAY) for n in range(1, 61)
    ]
    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed")],
        shifts=[(size, "T", 1, 1, size) for size in (11, 12, 13)],
        class_rooms=[
            (0, "Small", 10),
            *((n, "Large", 11 + n % 3) for n in range(1, 61)),
        ],
        schedules=[
            (n, 1, size, 0, 1, "9:00", "11:00", MONDAY)
            for n, size in enrollments.items()
        ]
        + evening_classes,
    )
    moved = (
        reassign_overcrowded_classes(spark, input_dir)
        .filter("new_room_id IS NOT NULL")
        .collect()
    )
    assert sorted(row.schedule_id for row in moved) == list(range(60))
    assert all(row.enrollment == 11 + row.new_room_id % 3 for row in moved)


def test_repair_makes_minimal_changes(spark, tmp_path):
    def make_weekly_classes(first_id, shift_id, room_id, weekday_id, start, end):
        days = (
            MONDAY + datetime.timedelta(weekday_id - 1 + 7 * week) for week in range(3)
        )
        return [
            (first_id + n, 1, shift_id, room_id, weekday_id, start, end, day)
            for n, day in enumerate(days)
        ]

    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed")],
        weekdays=[
            (1, "Segunda-feira", "Seg"),
            (2, "Terça-feira", "Ter"),
            (6, "Sábado", "Sáb"),
        ],
        class_groups=[(1, "A"), (2, "B"), (3, "B, C")],
        class_rooms=[(1, "Small", 10), (2, "Medium", 40), (3, "Large", 90)],
        shifts=[
            (1, "Big", 1, 1, 30),
            (2, "Early", 1, 1, 5),
            (3, "Long", 1, 2, 5),
            (4, "Joint", 1, 3, 5),
        ],
        schedules=[
            *make_weekly_classes(10, 1, 1, 1, "09:00:00", "10:00:00"),
            *make_weekly_classes(20, 2, 1, 6, "08:00:00", "08:30:00"),
            *make_weekly_classes(30, 3, 2, 2, "09:00:00", "12:00:00"),
            *make_weekly_classes(40, 4, 3, 2, "11:00:00", "12:00:00"),
        ],
    )
    proposal = to_dicts(repair_timetable(spark, input_dir))
    assert len(proposal) == 12 and all(
        r["class_date"] == r["old_class_date"] for r in proposal
    )
    columns = ["shift_id", "change", "room_id", "start_time"]
    assert {(*map(row.get, columns), *row["problems"]) for row in proposal} == {
        (1, "room", 2, "09:00:00", "overcrowded"),
        (2, "time", 1, "08:30:00", "unwanted"),
        (3, "none", 2, "09:00:00"),
        (4, "time", 3, "12:00:00", "group_clash"),
    }

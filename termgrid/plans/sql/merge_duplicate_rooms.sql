WITH merged AS (
    SELECT
        room_id,
        first_value(room_id) OVER duplicates AS survivor_id,
        first_value(name) OVER duplicates AS name,
        first_value(capacity IGNORE NULLS) OVER duplicates AS capacity
    FROM class_rooms
    WINDOW duplicates AS (
        PARTITION BY lower(trim(name, ' ')), CASE WHEN name IS NULL THEN room_id END
        ORDER BY room_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT merged.*, count(schedule_id) FILTER (room_id <> survivor_id) AS classes_moved
FROM merged LEFT JOIN schedules USING (room_id)
GROUP BY ALL

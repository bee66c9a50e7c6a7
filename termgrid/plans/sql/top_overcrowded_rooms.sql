SELECT
    program_id, room_id,
    row_number() OVER (
        PARTITION BY program_id ORDER BY sum(enrollment::BIGINT - capacity) DESC, room_id
    )::INTEGER AS room_rank,
    count(*) AS overcrowded_classes,
    sum(enrollment::BIGINT - capacity)::BIGINT AS excess_students,
    max(enrollment) AS max_enrollment
FROM current_classes
WHERE overcrowded AND program_id IS NOT NULL
GROUP BY program_id, room_id
QUALIFY room_rank <= 5

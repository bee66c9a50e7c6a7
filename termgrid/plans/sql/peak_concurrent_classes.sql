WITH held AS (
    SELECT * FROM current_classes
    WHERE class_date IS NOT NULL AND ends > starts AND program_id IS NOT NULL
),
moments AS (
    SELECT
        program_id, class_date, moment,
        count(*) AS classes,
        count(*) FILTER (starts <= moment AND moment < ends) AS running,
        sum(greatest(enrollment, 0)) FILTER (starts <= moment AND moment < ends) AS students
    FROM (SELECT DISTINCT program_id, class_date, starts AS moment FROM held)
    JOIN held USING (program_id, class_date)
    GROUP BY ALL
)
SELECT
    program_id, class_date, classes,
    max(running) AS peak_classes,
    (TIME '00:00' + to_seconds(first(moment ORDER BY running DESC, moment)))::VARCHAR AS peak_time,
    max(students)::BIGINT AS peak_students
FROM moments
GROUP BY program_id, class_date, classes

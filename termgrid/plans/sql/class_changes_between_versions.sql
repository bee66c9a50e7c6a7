WITH steps AS (
    SELECT *, lag(version_id) OVER (PARTITION BY turno ORDER BY version_id) AS previous_version_id
    FROM (SELECT DISTINCT turno, version_id FROM staging_rows WHERE turno IS NOT NULL)
    QUALIFY previous_version_id IS NOT NULL
),
later AS (
    SELECT steps.*, class_date, start_time, end_time, sala_aula
    FROM steps JOIN staged USING (turno, version_id)
),
earlier AS (
    SELECT steps.*, class_date, start_time, end_time, sala_aula
    FROM steps JOIN staged s ON s.turno = steps.turno AND s.version_id = previous_version_id
),
later_left AS (SELECT * EXCLUDE (sala_aula) FROM (FROM later EXCEPT ALL FROM earlier)),
earlier_left AS (SELECT * EXCLUDE (sala_aula) FROM (FROM earlier EXCEPT ALL FROM later)),
fates AS (
    SELECT * EXCLUDE (sala_aula), 'kept' AS fate FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL SELECT *, 'moved' FROM (FROM later_left INTERSECT ALL FROM earlier_left)
    UNION ALL SELECT *, 'added' FROM (FROM later_left EXCEPT ALL FROM earlier_left)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier_left EXCEPT ALL FROM later_left)
)
SELECT
    turno, version_id, previous_version_id,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'moved') AS room_changed,
    count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate = 'removed') AS removed
FROM fates
GROUP BY ALL

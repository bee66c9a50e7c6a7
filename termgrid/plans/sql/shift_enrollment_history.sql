WITH stated AS (
    SELECT turno, version_id, arg_min(inscritos_no_turno, row_id) AS enrollment
    FROM staging_rows
    WHERE turno IS NOT NULL AND inscritos_no_turno IS NOT NULL
    GROUP BY turno, version_id
),
runs AS (
    SELECT turno, enrollment, min(version_id) AS from_version_id, count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY turno ORDER BY version_id)
            - row_number() OVER (PARTITION BY turno, enrollment ORDER BY version_id) AS run
        FROM stated
    )
    GROUP BY turno, enrollment, run
)
SELECT
    turno, from_version_id, lead(from_version_id) OVER history AS to_version_id,
    enrollment, lag(enrollment) OVER history AS previous_enrollment, versions
FROM runs
WINDOW history AS (PARTITION BY turno ORDER BY from_version_id)

WITH patterns AS (
    SELECT version_id, turno, sala_aula, start_time, end_time, list(DISTINCT class_date) AS held
    FROM staged
    WHERE (turno || start_time || end_time || class_date) IS NOT NULL
    GROUP BY ALL
),
beginnings AS (
    SELECT *, unnest([d FOR d IN held IF NOT list_contains(held, d - 7)]) AS first_date
    FROM patterns
)
SELECT
    version_id, turno, sala_aula, start_time, end_time, first_date,
    list_min([
        d FOR d IN held
        IF d >= first_date AND (d - first_date) % 7 = 0 AND NOT list_contains(held, d + 7)
    ]) AS last_date,
    (last_date - first_date) // 7 + 1 AS sessions
FROM beginnings

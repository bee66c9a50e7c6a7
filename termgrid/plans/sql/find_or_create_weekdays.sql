SELECT
    dia_da_semana AS abbreviation, weekday_id AS stored_weekday_id, name,
    min(row_id) AS first_row_id, count(*) AS row_count
FROM batched LEFT JOIN first_weekdays found ON found.abbreviation = dia_da_semana
WHERE dia_da_semana IS NOT NULL
GROUP BY ALL

SELECT row_id, fault, version_id, expected_weekday
FROM (
    SELECT *, unnest([
        CASE WHEN dia IS NULL OR dia = '' THEN 'no_date' END,
        CASE WHEN dia <> '' AND class_date IS NULL THEN 'bad_date' END,
        CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'no_time' END,
        CASE WHEN end_time::TIME <= start_time::TIME THEN 'not_after_start' END,
        CASE WHEN (dia_da_semana IN week_days) IS NOT TRUE THEN 'unknown_weekday' END,
        CASE WHEN dia_da_semana IN week_days AND dia_da_semana <> expected_weekday
            THEN 'wrong_weekday' END
    ]) AS fault
    FROM (
        SELECT *, ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'] AS week_days,
            week_days[isodow(class_date)] AS expected_weekday
        FROM staged
    )
)
WHERE fault IS NOT NULL

SELECT
    row_id, version_id, turno AS shift_name, dia_da_semana AS weekday_abbreviation, room_name,
    start_time, end_time, class_date
FROM batched
WHERE reason IS NULL

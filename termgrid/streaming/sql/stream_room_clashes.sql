SELECT
    a.row_id AS row_id_a, b.row_id AS row_id_b, version_id, room_name AS sala_aula, class_date,
    least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM batched a JOIN batched b USING (version_id, room_name, class_date)
WHERE a.row_id < b.row_id AND a.turno <> b.turno
    AND a.starts < a.ends AND b.starts < b.ends AND a.starts < b.ends AND b.starts < a.ends

SELECT
    a.schedule_id AS schedule_id_a, b.schedule_id AS schedule_id_b, room_id, class_date,
    least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM current_classes a JOIN current_classes b USING (room_id, class_date)
WHERE a.schedule_id < b.schedule_id AND a.shift_id <> b.shift_id
    AND a.starts < a.ends AND b.starts < b.ends AND a.starts < b.ends AND b.starts < a.ends

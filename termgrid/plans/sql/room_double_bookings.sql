SELECT
    a.schedule_id AS schedule_id_a, b.schedule_id AS schedule_id_b,
    version_id, room_id, class_date,
    least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM timed a JOIN timed b USING (version_id, room_id, class_date)
WHERE a.schedule_id < b.schedule_id AND a.shift_id <> b.shift_id AND overlap_seconds > 0

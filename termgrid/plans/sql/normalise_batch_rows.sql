SELECT row_id, version_id, enrollment, room_name, capacity, start_time, end_time, class_date
FROM batched

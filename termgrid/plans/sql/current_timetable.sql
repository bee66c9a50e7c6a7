SELECT
    schedule_id, version_id, program_name, subject_name, shift_name, class_group_name, enrollment,
    room_name, weekday_name, class_date, start_time, end_time
FROM current_classes

SELECT 'academic_programs' AS table_name, program_id AS record_id, name
    FROM academic_programs ANTI JOIN processed USING (program_id)
UNION ALL SELECT 'subjects', subject_id, name FROM subjects ANTI JOIN processed USING (subject_id)
UNION ALL SELECT 'class_groups', class_group_id, name
    FROM class_groups
    ANTI JOIN (FROM shifts SEMI JOIN processed USING (shift_id)) USING (class_group_id)
UNION ALL SELECT 'shifts', shift_id, name FROM shifts ANTI JOIN processed USING (shift_id)
UNION ALL SELECT 'class_rooms', room_id, name FROM class_rooms ANTI JOIN processed USING (room_id)
UNION ALL SELECT 'weekdays', weekday_id, name FROM weekdays ANTI JOIN processed USING (weekday_id)
UNION ALL SELECT 'room_features', feature_id, name
    FROM room_features
    ANTI JOIN (FROM links SEMI JOIN processed USING (schedule_id)) USING (feature_id)

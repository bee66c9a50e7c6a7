WITH dimensions (table_name, record_id, name, natural_key) AS (
    SELECT 'academic_programs', program_id, name, [name] FROM academic_programs
    UNION ALL SELECT 'subjects', subject_id, name, [name, program_id::VARCHAR] FROM subjects
    UNION ALL SELECT 'class_groups', class_group_id, name, [name] FROM class_groups
    UNION ALL SELECT 'shifts', shift_id, name, [name, subject_id || '/' || class_group_id]
        FROM shifts
    UNION ALL SELECT 'class_rooms', room_id, name, [name] FROM class_rooms
    UNION ALL SELECT 'weekdays', weekday_id, name, [abbreviation] FROM weekdays
    UNION ALL SELECT 'room_features', feature_id, name, [name] FROM room_features
),
dangling (table_name, record_id, column_name) AS (
    SELECT 'subjects', subject_id, 'program_id'
        FROM subjects ANTI JOIN academic_programs USING (program_id)
    UNION SELECT 'shifts', shift_id, 'subject_id' FROM shifts ANTI JOIN subjects USING (subject_id)
    UNION SELECT 'shifts', shift_id, 'class_group_id'
        FROM shifts ANTI JOIN class_groups USING (class_group_id)
    UNION SELECT 'schedules', schedule_id, 'version_id'
        FROM schedules ANTI JOIN schedule_versions USING (version_id)
    UNION SELECT 'schedules', schedule_id, 'shift_id'
        FROM schedules ANTI JOIN shifts USING (shift_id)
    UNION SELECT 'schedules', schedule_id, 'room_id'
        FROM schedules ANTI JOIN class_rooms USING (room_id) WHERE room_id IS NOT NULL
    UNION SELECT 'schedules', schedule_id, 'weekday_id'
        FROM schedules ANTI JOIN weekdays USING (weekday_id) WHERE weekday_id IS NOT NULL
    UNION SELECT 'schedule_features', schedule_id, 'schedule_id'
        FROM schedule_features ANTI JOIN schedules USING (schedule_id)
    UNION SELECT 'schedule_features', schedule_id, 'feature_id'
        FROM schedule_features ANTI JOIN room_features USING (feature_id)
)
SELECT table_name, record_id, 'dangling_' || column_name AS problem, NULL::BIGINT AS original_id
FROM dangling
UNION ALL
SELECT table_name, record_id, 'null_name', NULL FROM dimensions WHERE name IS NULL
UNION ALL
SELECT table_name, record_id, 'repeated_key',
    min(record_id) OVER (PARTITION BY table_name, natural_key) AS lowest
FROM dimensions
WHERE natural_key[1] IS NOT NULL
QUALIFY record_id > lowest

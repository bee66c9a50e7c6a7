WITH lists AS (
    SELECT
        schedule_id,
        string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (feature_type = 'requested') AS asked,
        string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (feature_type = 'real') AS given
    FROM schedule_features JOIN room_features USING (feature_id)
    GROUP BY schedule_id
)
SELECT
    schedule_id, version_id,
    array_to_string([
        CASE
            WHEN field IS NULL THEN ''
            WHEN field = '' OR regexp_matches(field, '[;"\r\n]')
                THEN '"' || replace(field, '"', '""') || '"'
            ELSE field
        END
        FOR field IN [
            program_name, subject_name, shift_name, class_group_name, enrollment::VARCHAR,
            abbreviation, start_time, end_time, strftime(class_date, '%d/%m/%Y'),
            asked, room_name, capacity::VARCHAR, given
        ]
    ], ';') AS record
FROM processed LEFT JOIN lists USING (schedule_id)

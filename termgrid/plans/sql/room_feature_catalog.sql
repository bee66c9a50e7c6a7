WITH reported AS (
    SELECT *, count(DISTINCT schedule_id) OVER (PARTITION BY room_id) AS room_reports
    FROM processed JOIN links USING (schedule_id)
    WHERE room_id IS NOT NULL AND feature_type = 'real'
)
SELECT
    room_id, feature_id, name AS feature_name, room_reports,
    count(*) AS feature_reports,
    max(version_id) AS last_version_id,
    count(*) > room_reports / 2 AS confirmed
FROM reported LEFT JOIN room_features USING (feature_id)
GROUP BY room_id, feature_id, name, room_reports

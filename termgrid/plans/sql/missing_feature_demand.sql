WITH misses AS (SELECT *, count(*) OVER (PARTITION BY schedule_id) AS missed FROM unmet_requests)
SELECT
    version_id, room_id, feature_id, name AS feature_name,
    count(*) AS requesting_classes,
    count(missed) AS missing_classes,
    count(DISTINCT shift_id) FILTER (missed > 0) AS missing_shifts,
    count(*) FILTER (missed = 1) AS cleared_classes
FROM processed
JOIN links USING (schedule_id)
LEFT JOIN misses USING (schedule_id, feature_id)
LEFT JOIN room_features USING (feature_id)
WHERE room_id IS NOT NULL AND feature_type = 'requested'
GROUP BY version_id, room_id, feature_id, name
HAVING missing_classes > 0

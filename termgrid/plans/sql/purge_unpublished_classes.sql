SELECT
    version_id, status,
    count(DISTINCT schedule_id) FILTER (status = 'processed') AS classes_kept,
    count(DISTINCT schedule_id) FILTER (status IS DISTINCT FROM 'processed') AS classes_deleted,
    count(feature_id) FILTER (status = 'processed') AS links_kept,
    count(feature_id) FILTER (status IS DISTINCT FROM 'processed') AS links_deleted
FROM schedules
LEFT JOIN schedule_versions USING (version_id)
LEFT JOIN schedule_features USING (schedule_id)
GROUP BY version_id, status

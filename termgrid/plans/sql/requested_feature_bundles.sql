WITH RECURSIVE requests AS (
    SELECT schedule_id, feature_id, u.feature_id IS NULL AS met
    FROM processed
    JOIN links USING (schedule_id)
    LEFT JOIN unmet_requests u USING (schedule_id, feature_id)
    WHERE feature_type = 'requested'
),
subsets AS (
    SELECT schedule_id, [feature_id] AS feature_ids, met FROM requests
    UNION ALL
    SELECT schedule_id, list_append(feature_ids, feature_id), subsets.met AND requests.met
    FROM subsets JOIN requests USING (schedule_id)
    WHERE feature_id > feature_ids[-1]
)
SELECT
    feature_ids,
    count(*) AS requesting_classes,
    count(*) FILTER (met) AS satisfied_classes,
    count(*) / total AS support
FROM subsets, (SELECT count(DISTINCT schedule_id) AS total FROM requests)
GROUP BY feature_ids, total
HAVING count(*) * 200 >= total

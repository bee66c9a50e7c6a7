WITH refused AS (
    SELECT version_id FROM unreadable_versions
    UNION
    SELECT version_id FROM staging_rows JOIN staged_items USING (row_id)
    WHERE turno IN (SELECT name FROM shifts GROUP BY name HAVING count(*) > 1)
),
pooled AS (
    SELECT DISTINCT version_id, turno, start_time, end_time, class_date, feature_id, feature_type
    FROM staged JOIN staged_items USING (row_id) JOIN room_features ON name = item
)
SELECT row_id, feature_id, feature_type, version_id
FROM staged
JOIN pooled USING (version_id, turno, start_time, end_time, class_date)
ANTI JOIN refused USING (version_id)
WHERE turno IN (SELECT name FROM shifts)

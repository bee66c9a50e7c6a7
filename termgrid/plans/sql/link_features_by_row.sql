SELECT
    row_id, feature_type, item AS feature_name,
    (SELECT min(feature_id) FROM room_features WHERE name = item) AS stored_feature_id
FROM batch_items JOIN batched USING (row_id)
WHERE reason IS NULL

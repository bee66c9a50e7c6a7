SELECT item AS name, min(version_id) AS version_id
FROM staged_items JOIN staging_rows USING (row_id) ANTI JOIN room_features f ON f.name = item
GROUP BY item

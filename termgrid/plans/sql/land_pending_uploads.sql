SELECT
    version_id,
    CASE
        WHEN binary_file IS NULL THEN 'missing'
        WHEN octet_length(binary_file) = 0 THEN 'empty'
        ELSE 'ready'
    END AS state,
    octet_length(binary_file) AS size_bytes,
    CASE WHEN state = 'ready' THEN 'schedule_' || version_id || '.csv' END AS file_name,
    CASE WHEN state = 'ready' THEN sha256(binary_file) END AS sha256
FROM schedule_versions
WHERE status = 'pending'

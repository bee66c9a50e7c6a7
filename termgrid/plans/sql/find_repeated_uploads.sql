SELECT
    version_id,
    first_value(version_id) OVER same_file AS original_version_id,
    first_value(status) OVER same_file AS original_status,
    octet_length(binary_file) AS size_bytes,
    count(*) OVER (PARTITION BY binary_file) AS copies
FROM schedule_versions
WHERE octet_length(binary_file) > 0
WINDOW same_file AS (PARTITION BY binary_file ORDER BY version_id)
QUALIFY version_id <> original_version_id

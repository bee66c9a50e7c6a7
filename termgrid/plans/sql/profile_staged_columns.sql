SELECT
    version_id, field_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INTEGER AS max_length
FROM (SELECT version_id, COLUMNS(* EXCLUDE (row_id, version_id))::VARCHAR FROM staging_rows)
UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (version_id))))
GROUP BY version_id, field_name

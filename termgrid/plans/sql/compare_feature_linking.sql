WITH by_row AS (
    SELECT row_id, count(*) AS missing FROM (
        SELECT row_id, clean_item FROM staged_items WHERE feature_type = 'requested'
        EXCEPT
        SELECT row_id, clean_item FROM staged_items WHERE feature_type = 'real'
    )
    GROUP BY row_id
),
by_slot AS (
    SELECT
        version_id, turno, start_time, end_time, class_date,
        count(DISTINCT item) - count(DISTINCT item) FILTER (feature_type = 'real') AS missing
    FROM staged JOIN staged_items USING (row_id)
    GROUP BY ALL
)
SELECT
    row_id, version_id, turno,
    coalesce(by_row.missing, 0)::INTEGER AS missing_by_row,
    coalesce(by_slot.missing, 0)::INTEGER AS missing_by_slot
FROM staged
LEFT JOIN by_row USING (row_id)
LEFT JOIN by_slot USING (version_id, turno, start_time, end_time, class_date)
WHERE (missing_by_row = 0) <> (missing_by_slot = 0)

SELECT
    row_id, version_id, batch_no, reason,
    CASE reason WHEN 'start_time' THEN inicio WHEN 'end_time' THEN fim WHEN 'date' THEN dia END
        AS bad_value
FROM batched
WHERE reason IS NOT NULL

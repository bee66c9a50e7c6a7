SELECT
    to_timestamp(floor(epoch(r.sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT row_id) AS distinct_rows,
    count(DISTINCT (r.version_id, r.batch_no)) AS batches,
    count(DISTINCT r.version_id) AS versions,
    count(DISTINCT row_id) FILTER (starts IS NULL OR ends IS NULL) AS bad_time_rows
FROM batch_rows r JOIN batched USING (row_id)
WHERE r.sent_at IS NOT NULL
GROUP BY hour_start

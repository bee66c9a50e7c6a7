WITH deliveries AS (
    SELECT *, max(copies) OVER (PARTITION BY version_id, batch_no) AS times_sent
    FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS copies FROM batch_rows)
),
gaps AS (
    SELECT
        version_id,
        lag(batch_no, 1, 0) OVER (PARTITION BY version_id ORDER BY batch_no) + 1 AS gap_from,
        batch_no - 1 AS gap_to
    FROM (SELECT DISTINCT version_id, batch_no FROM batch_rows WHERE batch_no > 0)
    QUALIFY gap_from <= gap_to
),
missing AS (
    SELECT
        version_id,
        list({'first': gap_from, 'last': gap_to} ORDER BY gap_from) AS ranges,
        sum(gap_to - gap_from + 1) AS numbers
    FROM gaps
    GROUP BY version_id
)
SELECT
    version_id,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT batch_no) AS batches,
    count(DISTINCT batch_no) FILTER (times_sent > 1) AS repeated_batches,
    count(DISTINCT batch_no) FILTER (copies < times_sent) AS cut_short_batches,
    max(sent_at) AS last_sent_at,
    coalesce(any_value(ranges), []) AS missing_ranges,
    coalesce(any_value(numbers), 0)::BIGINT AS missing_batches
FROM deliveries LEFT JOIN missing USING (version_id)
GROUP BY version_id

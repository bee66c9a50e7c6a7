WITH moments AS (
    SELECT
        version_id, member_group, class_date, moment,
        sum(step) AS change,
        sum(sum(step)) OVER (PARTITION BY version_id, member_group, class_date ORDER BY moment)
            AS running
    FROM (SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM attended)
    GROUP BY version_id, member_group, class_date, moment
),
-- Blocks and gaps take turns between the moments at which the group gets busy or free.
turns AS (
    SELECT *, lead(moment) OVER (PARTITION BY version_id, member_group, class_date ORDER BY moment)
        - moment AS seconds
    FROM moments
    WHERE running = 0 OR running = change
)
SELECT
    version_id, member_group, class_date, classes,
    (TIME '00:00' + to_seconds(min(moment)))::VARCHAR AS first_start,
    (TIME '00:00' + to_seconds(max(moment)))::VARCHAR AS last_end,
    sum(seconds) FILTER (running > 0)::INTEGER AS busy_seconds,
    max(seconds) FILTER (running > 0) AS longest_block_seconds,
    coalesce(sum(seconds) FILTER (running = 0), 0)::INTEGER AS idle_seconds,
    coalesce(max(seconds) FILTER (running = 0), 0) AS longest_gap_seconds
FROM turns
JOIN (SELECT version_id, member_group, class_date, count(*) AS classes FROM attended GROUP BY ALL)
    USING (version_id, member_group, class_date)
GROUP BY version_id, member_group, class_date, classes

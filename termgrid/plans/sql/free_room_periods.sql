WITH room_days AS (
    SELECT * FROM (SELECT DISTINCT version_id, room_id FROM timed WHERE room_id IS NOT NULL)
    JOIN (SELECT DISTINCT version_id, class_date FROM timed) USING (version_id)
),
blocked AS (
    SELECT version_id, room_id, class_date, starts, ends FROM timed WHERE room_id IS NOT NULL
    UNION ALL SELECT *, 0, 8 * 3600 FROM room_days
    UNION ALL SELECT *, 22 * 3600, 24 * 3600 FROM room_days
),
stretches AS (
    SELECT
        version_id, room_id, class_date, moment,
        lead(moment) OVER timeline AS next_moment,
        sum(sum(step)) OVER timeline AS running
    FROM (SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM blocked)
    GROUP BY version_id, room_id, class_date, moment
    WINDOW timeline AS (PARTITION BY version_id, room_id, class_date ORDER BY moment)
)
SELECT
    version_id, room_id, class_date,
    (TIME '00:00' + to_seconds(moment))::VARCHAR AS free_from,
    (TIME '00:00' + to_seconds(next_moment))::VARCHAR AS free_until,
    next_moment - moment AS free_seconds
FROM stretches
WHERE running = 0 AND next_moment IS NOT NULL

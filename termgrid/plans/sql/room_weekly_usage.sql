WITH held AS (
    SELECT *, date_trunc('week', class_date)::DATE AS week_start
    FROM timed WHERE enrollment IS NOT NULL AND stored_room_id IS NOT NULL
),
-- The stretches between the moments at which a class begins or ends.
stretches AS (
    SELECT
        version_id, room_id, week_start,
        lead(moment) OVER timeline - moment AS seconds,
        sum(sum(step)) OVER timeline AS running
    FROM (SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM held)
    GROUP BY version_id, room_id, week_start, class_date, moment
    WINDOW timeline AS (PARTITION BY version_id, room_id, class_date ORDER BY moment)
),
occupied AS (
    SELECT version_id, room_id, week_start, sum(seconds)::BIGINT AS occupied_seconds
    FROM stretches WHERE running > 0 GROUP BY ALL
)
SELECT
    version_id, room_id, week_start,
    count(*) AS classes,
    sum(ends - starts)::BIGINT AS booked_seconds,
    occupied_seconds,
    CASE WHEN capacity > 0
        THEN sum((ends - starts) * enrollment::BIGINT) / (sum(ends - starts) * capacity)
    END AS seat_fill
FROM held JOIN occupied USING (version_id, room_id, week_start)
GROUP BY version_id, room_id, week_start, occupied_seconds, capacity

WITH needy AS (SELECT * FROM timed WHERE enrollment IS NOT NULL AND (overcrowded OR inadequate)),
offers AS (
    SELECT n.schedule_id, version_id, n.class_date, n.starts, n.ends, r.room_id, r.capacity
    FROM needy n
    JOIN (SELECT DISTINCT version_id, room_id, capacity FROM timed) r USING (version_id)
    WHERE r.capacity >= n.enrollment AND r.room_id IS DISTINCT FROM n.room_id
),
installed AS (
    SELECT version_id, room_id, feature_id
    FROM timed JOIN schedule_features USING (schedule_id)
    WHERE feature_type = 'real'
),
ruled_out AS (
    SELECT schedule_id, room_id
    FROM offers
    JOIN schedule_features USING (schedule_id)
    ANTI JOIN installed USING (version_id, room_id, feature_id)
    WHERE feature_type = 'requested'
    UNION
    SELECT o.schedule_id, room_id
    FROM offers o JOIN timed t USING (version_id, room_id, class_date)
    WHERE o.starts < t.ends AND t.starts < o.ends
)
SELECT
    schedule_id, needy.version_id,
    count(c.room_id) AS candidates,
    first(c.room_id ORDER BY c.capacity, c.room_id) AS suggested_room_id,
    min(c.capacity) AS suggested_capacity
FROM needy
LEFT JOIN (FROM offers ANTI JOIN ruled_out USING (schedule_id, room_id)) c USING (schedule_id)
GROUP BY schedule_id, needy.version_id

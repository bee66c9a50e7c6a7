WITH RECURSIVE claims AS (
    SELECT version_id, class_date, shift_id, starts, ends, 'room ' || room_id AS needed FROM timed
    UNION
    SELECT version_id, class_date, shift_id, starts, ends, 'group ' || member_group FROM attended
),
clashes AS (
    SELECT DISTINCT version_id, a.shift_id, b.shift_id AS other
    FROM claims a JOIN claims b USING (version_id, class_date, needed)
    WHERE a.shift_id <> b.shift_id AND a.starts < b.ends AND b.starts < a.ends
),
reached AS (
    SELECT * FROM clashes
    UNION
    SELECT r.version_id, r.shift_id, c.other
    FROM reached r JOIN clashes c ON c.version_id = r.version_id AND c.shift_id = r.other
)
SELECT version_id, shift_id, min(other) AS cluster_id, count(*) AS cluster_size, direct_clashes
FROM reached
JOIN (SELECT version_id, shift_id, count(*) AS direct_clashes FROM clashes GROUP BY ALL)
    USING (version_id, shift_id)
GROUP BY version_id, shift_id, direct_clashes

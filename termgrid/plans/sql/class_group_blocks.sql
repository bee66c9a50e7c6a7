WITH RECURSIVE ties AS (
    SELECT DISTINCT a.member_group, b.member_group AS other
    FROM group_members a JOIN group_members b USING (class_group_id)
    WHERE class_group_id IN (SELECT class_group_id FROM shifts)
),
reached AS (
    SELECT * FROM ties
    UNION
    SELECT r.member_group, t.other FROM reached r JOIN ties t ON t.member_group = r.other
)
SELECT
    member_group, min(other) AS block_name, count(*) AS block_size,
    (SELECT count(*) - 1 FROM ties t WHERE t.member_group = reached.member_group) AS direct_ties
FROM reached
GROUP BY member_group

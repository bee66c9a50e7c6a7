SELECT
    version_id, member_group, a.shift_id AS shift_id_a, b.shift_id AS shift_id_b,
    count(*) AS clashing_pairs,
    count(DISTINCT class_date) AS clash_days,
    min(class_date) AS first_date
FROM attended a JOIN attended b USING (version_id, member_group, class_date)
WHERE a.shift_id < b.shift_id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL

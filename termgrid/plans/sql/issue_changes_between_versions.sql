SELECT
    *,
    CASE WHEN issues_before = 0 THEN 'new' WHEN issues_after = 0 THEN 'resolved'
        ELSE 'persisting' END AS trend
FROM (
    SELECT
        shift_id, version_id, rule_name,
        lag(version_id) OVER history AS previous_version_id,
        lag(count(*) FILTER (broken)) OVER history AS issues_before,
        count(*) FILTER (broken) AS issues_after
    FROM processed UNPIVOT (broken FOR rule_name IN (overcrowded, inadequate, unwanted))
    GROUP BY shift_id, version_id, rule_name
    WINDOW history AS (PARTITION BY shift_id, rule_name ORDER BY version_id)
)
WHERE issues_before + issues_after > 0

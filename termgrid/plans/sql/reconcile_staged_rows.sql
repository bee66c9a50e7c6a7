SELECT
    version_id,
    count(*) AS row_count,
    count(*) FILTER (turno IS NULL) AS rows_without_turno,
    count(*) FILTER (turno IS NOT NULL AND matches = 0) AS rows_unknown_shift,
    count(*) FILTER (matches = 1) AS rows_one_shift,
    count(*) FILTER (matches > 1) AS rows_many_shifts,
    sum(matches)::BIGINT AS matched_pairs,
    max(matches) AS max_matches,
    avg(matches) FILTER (matches > 0) AS fanout
FROM (SELECT *, (SELECT count(*) FROM shifts WHERE name = turno) AS matches FROM staging_rows)
GROUP BY version_id

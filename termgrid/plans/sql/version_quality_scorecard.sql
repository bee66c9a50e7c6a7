SELECT
    version_id,
    count(schedule_id) AS classes,
    count(*) FILTER (overcrowded) AS overcrowded,
    count(*) FILTER (inadequate) AS inadequate,
    count(*) FILTER (unwanted) AS unwanted,
    count(*) FILTER (overcrowded OR inadequate OR unwanted) AS flagged_classes,
    coalesce(sum(enrollment::BIGINT - capacity) FILTER (overcrowded), 0)::BIGINT AS excess_students,
    avg((NOT (overcrowded OR inadequate OR unwanted))::INTEGER) AS clean_share
FROM processed_versions LEFT JOIN classes USING (version_id)
GROUP BY version_id

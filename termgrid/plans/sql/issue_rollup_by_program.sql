SELECT
    CASE grouping(program_id, subject_id)
        WHEN 0 THEN 'subject' WHEN 1 THEN 'program' ELSE 'version'
    END AS level,
    version_id, program_id, subject_id,
    count(*) AS classes,
    count(*) FILTER (overcrowded) AS overcrowded,
    count(*) FILTER (inadequate) AS inadequate,
    count(*) FILTER (unwanted) AS unwanted
FROM processed
WHERE subject_id IS NOT NULL
GROUP BY version_id, ROLLUP (program_id, subject_id)

SELECT version_id, curso AS name
FROM (SELECT DISTINCT version_id, curso FROM staging_rows)
ANTI JOIN academic_programs p ON p.name = curso
QUALIFY curso IS NULL OR version_id = min(version_id) OVER (PARTITION BY curso)

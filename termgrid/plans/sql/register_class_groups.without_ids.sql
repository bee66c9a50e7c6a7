SELECT turma AS name, min(version_id) AS version_id
FROM staging_rows ANTI JOIN class_groups g ON g.name = turma
WHERE turma IS NOT NULL
GROUP BY turma

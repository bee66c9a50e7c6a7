WITH proposals AS (
    SELECT DISTINCT version_id, unidade_execucao AS name, program_id
    FROM staging_rows JOIN academic_programs p ON p.name = curso
)
SELECT * FROM proposals
ANTI JOIN subjects USING (name, program_id)
QUALIFY name IS NULL OR version_id = min(version_id) OVER (PARTITION BY name, program_id)

WITH proposals AS (
    SELECT DISTINCT
        version_id, turno AS name, subject_id, class_group_id,
        coalesce(inscritos_no_turno, 0) AS enrollment
    FROM staging_rows, subjects, class_groups
    WHERE subjects.name = unidade_execucao AND class_groups.name = turma
)
SELECT * FROM proposals
ANTI JOIN shifts USING (name, subject_id, class_group_id)
QUALIFY name IS NULL
    OR version_id = min(version_id) OVER (PARTITION BY name, subject_id, class_group_id)

WITH first_rows AS (
    SELECT DISTINCT ON (turno) * FROM batched
    WHERE (curso || unidade_execucao || turno || turma) IS NOT NULL
    ORDER BY turno, row_id
)
SELECT
    turno AS name, shift_id AS stored_shift_id, row_id AS first_row_id,
    if(shift_id IS NULL, curso, program_name) AS program_name,
    if(shift_id IS NULL, unidade_execucao, subject_name) AS subject_name,
    if(shift_id IS NULL, turma, class_group_name) AS class_group_name,
    coalesce(found.enrollment, first_rows.enrollment) AS enrollment
FROM first_rows
LEFT JOIN first_shifts found ON found.name = turno
LEFT JOIN named_shifts USING (shift_id)

SELECT * FROM (
    SELECT
        version_id, turno,
        (SELECT count(*) FROM shifts WHERE name = turno) AS stored_shifts,
        count(DISTINCT (unidade_execucao, turma, coalesce(inscritos_no_turno, 0)))
            FILTER (unidade_execucao IS NOT NULL AND turma IS NOT NULL) AS definitions,
        count(*) AS row_count,
        count(*) FILTER (caracteristicas_pedidas <> '' OR caracteristicas_reais <> '')
            AS feature_rows
    FROM staging_rows
    WHERE turno IS NOT NULL
    GROUP BY version_id, turno
)
WHERE stored_shifts > 1 OR definitions > 1

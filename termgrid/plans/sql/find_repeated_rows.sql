SELECT
    min(row_id) AS first_row_id, max(row_id) AS last_row_id, version_id, turno, count(*) AS copies
FROM staged
GROUP BY
    version_id, curso, unidade_execucao, turno, turma, inscritos_no_turno, dia_da_semana,
    coalesce(start_time, inicio), coalesce(end_time, fim),
    class_date, CASE WHEN class_date IS NULL THEN dia END,
    caracteristicas_pedidas, sala_aula, lotacao, caracteristicas_reais
HAVING count(*) > 1

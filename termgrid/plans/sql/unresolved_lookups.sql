WITH unresolved AS (
    SELECT 'sala_aula' AS field_name, sala_aula AS raw_value, version_id
    FROM staging_rows ANTI JOIN class_rooms ON name = sala_aula
    WHERE sala_aula NOT IN ('', 'Não necessita de sala')
    UNION ALL
    SELECT 'dia_da_semana', dia_da_semana, version_id
    FROM staging_rows ANTI JOIN weekdays ON abbreviation = dia_da_semana
    WHERE dia_da_semana <> ''
)
SELECT
    field_name, raw_value,
    count(*) AS row_count,
    count(DISTINCT version_id) AS version_count,
    min(version_id) AS first_version_id
FROM unresolved
GROUP BY field_name, raw_value

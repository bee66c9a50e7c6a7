WITH statements AS (
    SELECT room_id, capacity, lotacao, count(*) OVER (PARTITION BY room_id, lotacao) AS frequency
    FROM class_rooms JOIN staging_rows ON sala_aula = name
    WHERE lotacao IS NOT NULL
)
SELECT
    room_id, capacity AS stored_capacity,
    count(*) AS statements,
    count(*) FILTER (lotacao IS DISTINCT FROM capacity) AS differing_statements,
    min(lotacao) AS min_stated,
    max(lotacao) AS max_stated,
    first(lotacao ORDER BY frequency DESC, lotacao) AS usual_stated
FROM statements
GROUP BY room_id, capacity
HAVING differing_statements > 0

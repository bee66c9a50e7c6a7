SELECT
    version_id,
    count(*) FILTER (by_upload IS NULL OR by_store IS NULL) AS not_comparable,
    count(*) FILTER (by_upload AND by_store) AS overcrowded_both,
    count(*) FILTER (by_upload AND NOT by_store) AS upload_only,
    count(*) FILTER (NOT by_upload AND by_store) AS stored_only,
    count(*) FILTER (NOT by_upload AND NOT by_store) AS neither
FROM (
    SELECT version_id, inscritos_no_turno > lotacao AS by_upload, enrollment > capacity AS by_store
    FROM staging_rows
    LEFT JOIN first_shifts s ON s.name = turno
    LEFT JOIN first_rooms r ON r.name = sala_aula
)
GROUP BY version_id

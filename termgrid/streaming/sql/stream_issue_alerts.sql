WITH alerts (row_id, issue_type) AS (
    SELECT row_id, 'sobrelotação' FROM batched JOIN first_rooms r ON r.name = room_name
    WHERE enrollment > r.capacity
    UNION
    SELECT row_id, 'desadequado' FROM (
        SELECT row_id, item FROM batch_items WHERE feature_type = 'requested'
        EXCEPT
        SELECT row_id, item FROM batch_items WHERE feature_type = 'real'
    )
    UNION
    SELECT row_id, 'horário indesejado'
    FROM batched JOIN first_weekdays ON abbreviation = dia_da_semana
    WHERE name = 'Sábado' AND starts = 8 * 3600
)
SELECT row_id, issue_type, version_id, turno FROM alerts JOIN batched USING (row_id)

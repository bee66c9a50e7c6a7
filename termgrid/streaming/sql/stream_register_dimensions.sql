WITH mentions (kind, name, row_id) AS (
    SELECT 'program', curso, row_id FROM batched ANTI JOIN academic_programs ON name = curso
    UNION SELECT 'class_group', turma, row_id FROM batched ANTI JOIN class_groups ON name = turma
    UNION SELECT 'room', room_name, row_id FROM batched ANTI JOIN class_rooms ON name = room_name
    UNION SELECT 'feature', item, row_id FROM batch_items ANTI JOIN room_features ON name = item
)
SELECT kind, name, min(row_id) AS first_row_id, count(*) AS row_count
FROM mentions
WHERE name IS NOT NULL
GROUP BY kind, name

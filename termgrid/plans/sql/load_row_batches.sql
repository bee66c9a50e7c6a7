WITH progress AS (
    SELECT
        *,
        min(row_id) FILTER (reason IS NOT NULL) OVER (PARTITION BY version_id, batch_no) AS stop,
        (SELECT count(*) FROM batch_items i WHERE i.row_id = batched.row_id) AS links
    FROM batched
)
SELECT
    version_id, batch_no,
    count(*) AS row_count,
    count(*) FILTER (stop IS NULL OR row_id < stop) AS loaded_rows,
    coalesce(sum(links) FILTER (stop IS NULL OR row_id < stop), 0)::BIGINT AS feature_links,
    stop AS failed_row_id,
    CASE
        WHEN stop IS NULL THEN format('Batch de {} linhas processado com sucesso.', count(*))
        ELSE 'Erro no processamento do lote.'
    END AS message
FROM progress
GROUP BY version_id, batch_no, stop

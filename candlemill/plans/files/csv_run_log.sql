-- Uses: file_batches AS batches, stored_history AS history, accepted, replayed_rows
WITH errors AS (
    SELECT file_id, 'The file cannot be loaded: ' || status AS first_error FROM csv_load_status WHERE status != 'ok'
    UNION ALL
    SELECT file_id, message FROM csv_validation_report WHERE seq = 1
    UNION ALL
    SELECT batch_id, 'Rows that repeat a (date, ticker): ' || (count(*) - count(DISTINCT (date, ticker)))
    FROM batches GROUP BY batch_id HAVING count(*) > count(DISTINCT (date, ticker))
)
SELECT file_id, row_count, first_error IS NULL AS accepted, first_error,
       count(*) FILTER (effect = 'insert') AS inserted_count,
       count(*) FILTER (effect = 'update') AS updated_count,
       count(*) FILTER (effect = 'unchanged') AS unchanged_count
FROM csv_load_status
LEFT JOIN errors USING (file_id)
LEFT JOIN replayed_rows ON batch_id = file_id
GROUP BY ALL

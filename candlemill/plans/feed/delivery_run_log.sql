-- Uses: delivery_batches AS batches, stored_history AS history, accepted, replayed_rows
SELECT batch_id AS delivery_id,
       CASE WHEN row_count IS NULL THEN 'empty' WHEN missing_rows > 0 OR negative_rows > 0 THEN 'invalid'
            WHEN repeated_keys > 0 THEN 'repeated_key' ELSE 'applied' END AS outcome,
       coalesce(row_count, 0) AS record_count,
       count(*) FILTER (effect = 'insert') AS inserted_count,
       count(*) FILTER (effect = 'update') AS updated_count,
       count(*) FILTER (effect = 'unchanged') AS unchanged_count
FROM (SELECT delivery_id AS batch_id FROM deliveries UNION SELECT delivery_id FROM api_responses)
LEFT JOIN verdicts USING (batch_id)
LEFT JOIN replayed_rows USING (batch_id)
GROUP BY ALL

-- Uses: payload_status
SELECT delivery_id, count(response_id) AS response_count, count(*) FILTER (status != 'ok') AS skipped_count,
       coalesce(sum(entry_count), 0)::BIGINT AS record_count, record_count = 0 AS is_empty
FROM (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM api_responses)
LEFT JOIN (SELECT * FROM payload_status WHERE configured) USING (delivery_id)
GROUP BY delivery_id

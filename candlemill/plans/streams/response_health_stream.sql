-- Uses: payload_status
SELECT date_trunc('hour', requested_at) AS hour_start, status, count(*) AS response_count,
       sum(entry_count)::BIGINT AS entry_count
FROM payload_status JOIN decoded_responses USING (response_id, status)
GROUP BY ALL

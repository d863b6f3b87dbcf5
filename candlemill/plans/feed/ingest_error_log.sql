-- Uses: payload_status, delivery_batches AS batches, verdicts
WITH lowest AS (
    SELECT batch_id, unnest(range(3, 8)) AS rank, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS name,
           unnest([min(open), min(high), min(low), min(close), min(volume)]) AS value
    FROM batches GROUP BY batch_id
), problems AS (
    SELECT delivery_id, 0 AS rank, status AS reason, response_id, ticker, http_status
    FROM payload_status JOIN (SELECT DISTINCT response_id, http_status FROM api_responses) USING (response_id)
    WHERE configured AND status != 'ok'
    UNION ALL BY NAME
    SELECT delivery_id, 1 AS rank, 'no_data' AS reason
    FROM (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM api_responses)
    WHERE delivery_id NOT IN (SELECT batch_id FROM verdicts)
    UNION ALL BY NAME
    SELECT batch_id AS delivery_id, 2 AS rank, 'missing_values' AS reason FROM verdicts WHERE missing_rows > 0
    UNION ALL BY NAME
    SELECT batch_id AS delivery_id, rank, 'non_negative' AS reason, name AS column_name FROM lowest WHERE value < 0
    UNION ALL BY NAME
    SELECT batch_id AS delivery_id, 8 AS rank, 'repeated_key' AS reason FROM verdicts WHERE repeated_keys > 0
)
SELECT delivery_id, (row_number() OVER (PARTITION BY delivery_id ORDER BY rank, response_id))::INT AS seq,
       if(reason IN ('no_series', 'no_data'), 'warning', 'error') AS level,
       reason, response_id, ticker, http_status, column_name
FROM problems

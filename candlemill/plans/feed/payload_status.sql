-- Uses: decoded_responses
SELECT response_id, delivery_id, ticker, status,
       coalesce(len(list_distinct(json_keys(series))), 0) AS entry_count,
       ticker IN (SELECT ticker FROM ticker_universe) AS configured
FROM decoded_responses

-- Each response once, with its status and its series if that is a non-empty object.
SELECT response_id, delivery_id, ticker, requested_at,
       CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(member) = 'OBJECT' AND len(json_keys(member)) > 0 THEN 'ok'
            ELSE 'no_series' END AS status,
       CASE WHEN status = 'ok' THEN member END AS series
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document,
           json_extract(document, '$."Time Series (Daily)"') AS member
    FROM (SELECT DISTINCT * FROM api_responses)
)

-- Uses: decoded_responses
WITH entries AS (
    SELECT response_id, delivery_id, ticker, unnest(json_keys(series)) AS date_text,
           unnest(json_extract(series, '$.*')) AS entry, generate_subscripts(json_keys(series), 1) AS place
    FROM decoded_responses
    WHERE ticker IN (SELECT ticker FROM ticker_universe)
), cells AS (
    SELECT *, trim(entry ->> '$."1. open"') AS open, trim(entry ->> '$."2. high"') AS high,
           trim(entry ->> '$."3. low"') AS low, trim(entry ->> '$."4. close"') AS close,
           trim(entry ->> '$."5. volume"') AS volume
    FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY response_id, date_text)
)
SELECT response_id, delivery_id, date_text, try_cast(date_text AS TIMESTAMP) AS date, ticker,
       nullif(try_cast(COLUMNS('^(open|high|low|close)$') AS DOUBLE), 'NaN'::DOUBLE) AS "\1",
       CASE WHEN regexp_full_match(volume, '[+-]?\d+') THEN try_cast(volume AS BIGINT) END AS volume,
       fetched_at AS curr_timestamp
FROM cells LEFT JOIN deliveries USING (delivery_id)

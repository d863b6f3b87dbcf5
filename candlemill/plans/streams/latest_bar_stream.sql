-- Uses: sound_rows
SELECT * EXCLUDE (batch_id), batch_id, count(*) OVER (PARTITION BY ticker) AS rows_seen
FROM sound_rows
QUALIFY row_number() OVER (PARTITION BY ticker
                           ORDER BY (date, batch_id, curr_timestamp, open, high, low, close, volume) DESC) = 1

-- Uses: csv_load_status
SELECT file_id, row_no,
       max(moment) FILTER (name = 'Date') AS date,
       max(text) FILTER (name = 'Ticker') AS ticker,
       max(number) FILTER (name = 'Open') AS open,
       max(number) FILTER (name = 'High') AS high,
       max(number) FILTER (name = 'Low') AS low,
       max(number) FILTER (name = 'Close') AS close,
       max(try_cast(text AS BIGINT)) FILTER (name = 'Volume' AND is_integer) AS volume,
       max(moment) FILTER (name = 'curr_timestamp') AS curr_timestamp
FROM csv_cells JOIN csv_load_status USING (file_id)
WHERE status = 'ok' AND row_no > 0 AND is_bound
GROUP BY ALL

SELECT batch_id, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count, count(*) FILTER (value < 0) AS negative_count,
       count(*) FILTER (value = 0) AS zero_count,
       min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value
FROM (
    SELECT batch_id, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([open, high, low, close, volume]) AS value
    FROM batch_bars
)
GROUP BY ALL

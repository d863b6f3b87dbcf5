-- The gate's verdict on each of the `batches`.
WITH flagged AS (
    SELECT batch_id,
           (date IS NULL OR ticker IS NULL OR volume IS NULL OR curr_timestamp IS NULL
            OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) IS NOT FALSE AS is_missing,
           least(open, high, low, close, volume) < 0 AS is_negative,
           date IS NOT NULL AND ticker IS NOT NULL
               AND row_number() OVER (PARTITION BY batch_id, date, ticker) = 2 AS is_first_repeat
    FROM batches
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_rows,
       count(*) FILTER (is_negative) AS negative_rows, count(*) FILTER (is_first_repeat) AS repeated_keys,
       missing_rows = 0 AND negative_rows = 0 AND repeated_keys = 0 AS accepted
FROM flagged
GROUP BY batch_id

-- The `bars` with their return against the bar before.
SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
FROM bars
WINDOW series AS (PARTITION BY ticker ORDER BY date)

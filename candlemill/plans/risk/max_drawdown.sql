-- Uses: day_closes
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY bar_day) AS peak, close / peak - 1 AS drawdown
    FROM day_closes
), troughs AS (
    SELECT ticker, bar_day AS trough_day, peak, drawdown FROM falls WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, bar_day) = 1
)
SELECT ticker, coalesce(drawdown, 0) AS max_drawdown, min(bar_day) FILTER (close = peak) AS peak_day, trough_day,
       min(bar_day) FILTER (bar_day > trough_day AND close >= peak) AS recovery_day,
       arg_max(close, bar_day) / arg_min(close, bar_day) - 1 AS total_return
FROM day_closes LEFT JOIN troughs USING (ticker)
GROUP BY ticker, drawdown, trough_day

-- Each ticker's last finite, positive close per day, with its return against the one before.
SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY bar_day) AS previous_close,
       (close - previous_close) / previous_close AS day_return
FROM (
    SELECT ticker, date::DATE AS bar_day, arg_max(close, date) AS close
    FROM stored_bars WHERE close > 0 AND isfinite(close) GROUP BY ALL
)

SELECT ticker, date AS bar_time, close, lag(date) OVER series AS zero_bar_time
FROM stored_bars
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY close IS NOT NULL AND lag(close) OVER series = 0

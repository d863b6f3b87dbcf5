-- Uses: day_closes
WITH panel AS (
    SELECT ticker, trading_day
    FROM (SELECT ticker, min(bar_day) AS first_day, max(bar_day) AS last_day FROM day_closes GROUP BY ticker)
    JOIN trading_days ON trading_day BETWEEN first_day AND last_day
)
SELECT panel.ticker, trading_day, close, bar_day AS source_day, bar_day < trading_day AS is_filled
FROM panel ASOF JOIN day_closes ON panel.ticker = day_closes.ticker AND trading_day >= bar_day

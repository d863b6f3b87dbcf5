-- The entries of each ticker's vector of day returns, for tickers with at least 60 returns that are not constant.
-- Uses: day_closes
WITH cells AS (
    SELECT ticker, unnest((SELECT list(DISTINCT bar_day) FROM day_closes WHERE day_return IS NOT NULL)) AS bar_day
    FROM day_closes GROUP BY ticker HAVING count(day_return) >= 60
)
SELECT ticker, bar_day, coalesce(day_return, 0) AS entry
FROM cells LEFT JOIN day_closes USING (ticker, bar_day)
QUALIFY min(entry) OVER (PARTITION BY ticker) < max(entry) OVER (PARTITION BY ticker)

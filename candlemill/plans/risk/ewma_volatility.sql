-- Uses: stored_history AS bars, bar_returns
WITH RECURSIVE returns AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step
    FROM bar_returns WHERE daily_return IS NOT NULL
), variances AS (
    SELECT ticker, step, date, daily_return, daily_return ** 2 AS variance FROM returns WHERE step = 1
    UNION ALL
    SELECT r.ticker, r.step, r.date, r.daily_return, 0.94 * variance + 0.06 * r.daily_return ** 2
    FROM variances v JOIN returns r ON r.ticker = v.ticker AND r.step = v.step + 1
)
SELECT ticker, date AS bar_time, daily_return, sqrt(variance) AS ewma_volatility FROM variances

-- Uses: stored_history AS bars, bar_returns
SELECT ticker, date AS bar_time, daily_return, avg(daily_return) OVER earlier AS prior_mean,
       stddev_samp(daily_return) OVER earlier AS prior_volatility,
       (daily_return - prior_mean) / nullif(prior_volatility, 0) AS score
FROM bar_returns
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY prior_volatility > 1e-6 AND abs(score) > 4

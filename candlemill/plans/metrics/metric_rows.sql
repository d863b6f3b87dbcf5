-- The metric row of each of the `bars`, from lists of the values in its frames.
-- Uses: bar_returns
WITH framed AS (
    SELECT *, list((open + high + low + close) / 4) OVER recent AS prices, list(daily_return) OVER recent AS returns
    FROM bar_returns
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING)
)
SELECT curr_timestamp, framed.date::DATE AS date, ticker, prices[-1] AS avg_daily_price, daily_return,
       list_avg(returns[-7:]) AS avg_return_7d, list_avg(returns) AS avg_return_10d,
       list_stddev_samp(prices[-7:]) AS price_volatility_7d,
       list_stddev_samp(returns[-7:]) AS return_volatility_7d, list_stddev_samp(returns) AS return_volatility_10d,
       framed.date AS bar_time
FROM framed

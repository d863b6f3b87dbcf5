-- Uses: day_closes
WITH week_ends AS (
    SELECT max(trading_day) AS rebalance_day FROM trading_days GROUP BY date_trunc('week', trading_day)
    HAVING rebalance_day <= (SELECT max(date) FROM stored_bars)
), periods AS (
    SELECT rebalance_day, lag(rebalance_day) OVER weeks AS previous_day, lead(rebalance_day) OVER weeks AS next_day
    FROM week_ends WINDOW weeks AS (ORDER BY rebalance_day)
), members AS (
    SELECT *, (1 + 5 * (row_number() OVER (day ORDER BY momentum, ticker) - 1) // count(*) OVER day)::INT AS portfolio
    FROM (SELECT *, close / lag(close, 10) OVER (PARTITION BY ticker ORDER BY bar_day) AS momentum FROM day_closes)
    JOIN periods ON bar_day = rebalance_day
    WHERE momentum IS NOT NULL AND next_day IS NOT NULL
    WINDOW day AS (PARTITION BY rebalance_day)
), totals AS (
    SELECT m.rebalance_day, m.portfolio, count(*) AS ticker_count, avg(sold.close / m.close - 1) AS period_return,
           avg((earlier.ticker IS NULL)::INT) AS turnover
    FROM members m
    ASOF JOIN day_closes sold ON sold.ticker = m.ticker AND m.next_day >= sold.bar_day
    LEFT JOIN members earlier
        ON earlier.ticker = m.ticker AND earlier.rebalance_day = m.previous_day AND earlier.portfolio = m.portfolio
    GROUP BY ALL
)
SELECT *, product(1 + period_return) OVER (PARTITION BY portfolio ORDER BY rebalance_day) AS growth FROM totals

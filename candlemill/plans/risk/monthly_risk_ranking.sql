-- Uses: day_closes
SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY round(volatility, 9), ticker) AS place,
       (1 + 10 * (place - 1) // count(*) OVER (PARTITION BY month_start))::INT AS decile
FROM (
    SELECT ticker, date_trunc('month', bar_day)::DATE AS month_start, count(day_return) AS return_count,
           product(1 + day_return) - 1 AS month_return, stddev_samp(day_return) AS volatility
    FROM day_closes GROUP BY ALL HAVING return_count >= 2
)

-- Uses: day_closes
SELECT ticker, bar_day, day_return,
       avg(day_return) OVER short_span AS avg_return_7d, avg(day_return) OVER long_span AS avg_return_10d,
       stddev_samp(day_return) OVER short_span AS return_volatility_7d,
       stddev_samp(day_return) OVER long_span AS return_volatility_10d
FROM day_closes
WINDOW short_span AS (PARTITION BY ticker ORDER BY bar_day RANGE INTERVAL 6 DAYS PRECEDING),
       long_span AS (PARTITION BY ticker ORDER BY bar_day RANGE INTERVAL 9 DAYS PRECEDING)

-- Uses: stock_metrics
SELECT ticker, bar_time, if(avg_return_7d > avg_return_10d, 'up', 'down') AS side, avg_return_7d, avg_return_10d
FROM stock_metrics
WHERE abs(avg_return_7d - avg_return_10d) > 1e-9
QUALIFY side != lag(side) OVER (PARTITION BY ticker ORDER BY bar_time)

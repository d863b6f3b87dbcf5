-- Uses: stock_metrics
SELECT ticker, bar_time, return_volatility_7d,
       lag(return_volatility_7d) OVER (PARTITION BY ticker ORDER BY bar_time) AS previous_volatility
FROM stock_metrics
QUALIFY return_volatility_7d > 0.05 AND (previous_volatility IS NULL OR previous_volatility <= 0.05)

-- Uses: stock_metrics
SELECT * FROM stock_metrics SEMI JOIN ticker_universe USING (ticker)
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)

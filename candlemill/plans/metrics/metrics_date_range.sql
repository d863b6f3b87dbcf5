-- Uses: stock_metrics
SELECT * FROM stock_metrics SEMI JOIN ticker_universe USING (ticker)
WHERE bar_time >= TIMESTAMP '2024-10-01' AND bar_time < TIMESTAMP '2025-01-01'

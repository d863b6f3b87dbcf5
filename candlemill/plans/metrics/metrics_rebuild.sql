-- Uses: stock_metrics
SELECT * FROM stock_metrics

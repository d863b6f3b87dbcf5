-- Uses: stored_history AS bars, metric_rows
SELECT * FROM metric_rows

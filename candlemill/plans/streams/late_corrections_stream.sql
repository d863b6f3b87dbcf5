-- Uses: bars_upsert AS bars, metric_rows
SELECT b.*, m.* EXCLUDE (curr_timestamp, date, ticker, bar_time)
FROM bars b JOIN metric_rows m ON m.ticker = b.ticker AND m.bar_time = b.date

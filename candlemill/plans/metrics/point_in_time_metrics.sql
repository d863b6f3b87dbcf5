-- Uses: vintage_bars AS bars, metric_rows
SELECT split_part(b.ticker, ' ', 1)::BIGINT AS batch_id, substr(b.ticker, strpos(b.ticker, ' ') + 1) AS ticker,
       bar_time, close, m.* EXCLUDE (date, ticker, bar_time)
FROM bars b JOIN metric_rows m ON m.ticker = b.ticker AND m.bar_time = b.date
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY b.ticker)

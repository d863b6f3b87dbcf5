SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS bar_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM stored_bars)
GROUP BY ALL

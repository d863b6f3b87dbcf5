SELECT ticker, min(date) AS run_start, max(date) AS run_end, count(*) AS bar_count, close,
       sum(volume)::BIGINT AS total_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM stored_bars
)
WHERE NOT isnan(close)
GROUP BY ticker, close, run
HAVING count(*) >= 5

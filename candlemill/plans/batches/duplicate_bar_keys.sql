SELECT batch_id, date, ticker, count(*) AS row_count, count(DISTINCT (open, high, low, close, volume)) AS version_count
FROM batch_bars
WHERE date IS NOT NULL AND ticker IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

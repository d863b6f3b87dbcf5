WITH present AS (
    SELECT DISTINCT ticker, date::DATE AS trading_day FROM stored_bars
), missing AS (
    SELECT ticker, trading_day, day_no - row_number() OVER (PARTITION BY ticker ORDER BY trading_day) AS run
    FROM (SELECT ticker, min(trading_day) AS first_day, max(trading_day) AS last_day FROM present GROUP BY ticker)
    JOIN (SELECT *, row_number() OVER (ORDER BY trading_day) AS day_no FROM trading_days)
        ON trading_day BETWEEN first_day AND last_day
    ANTI JOIN present USING (ticker, trading_day)
)
SELECT ticker, min(trading_day) AS gap_start, max(trading_day) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY ticker, run

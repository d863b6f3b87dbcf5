WITH days AS (
    SELECT trading_day, row_number() OVER (ORDER BY trading_day DESC) AS age
    FROM trading_days WHERE trading_day <= (SELECT max(date)::DATE FROM stored_bars)
), needs AS (
    SELECT ticker, count(*) AS missing_days, max(age) AS oldest_age
    FROM (SELECT ticker, min(date)::DATE AS first_day FROM stored_bars GROUP BY ticker)
    JOIN days ON trading_day >= first_day
    ANTI JOIN (SELECT ticker, date::DATE AS trading_day FROM stored_bars) USING (ticker, trading_day)
    WHERE ticker IN (SELECT ticker FROM ticker_universe)
    GROUP BY ticker
    UNION ALL
    SELECT DISTINCT ticker, NULL, NULL FROM ticker_universe ANTI JOIN stored_bars USING (ticker)
), queue AS (
    SELECT *, row_number() OVER (ORDER BY missing_days DESC NULLS FIRST, ticker) AS place,
           (place - 1) // 25 + 1 AS day_no
    FROM needs
)
SELECT ticker, missing_days, if(oldest_age + day_no <= 100, 'compact', 'full') AS output_size, place, day_no
FROM queue

WITH spans AS (
    SELECT ticker, count(date) AS bar_count, min(date) AS first_bar_time, max(date) AS last_bar_time,
           max(curr_timestamp) AS last_stamp
    FROM (SELECT ticker FROM ticker_universe UNION SELECT ticker FROM stored_bars) LEFT JOIN stored_bars USING (ticker)
    GROUP BY ticker
)
SELECT ticker, ticker IN (SELECT ticker FROM ticker_universe) AS configured, * EXCLUDE (ticker),
       CASE WHEN bar_count > 0 THEN (
           SELECT count(*) FROM trading_days
           WHERE trading_day > last_bar_time::DATE AND trading_day <= (SELECT max(date)::DATE FROM stored_bars)
       ) END AS days_behind
FROM spans

-- Uses: day_closes
SELECT bar_day, count(*) AS ticker_count, count(*) FILTER (day_return > 0) AS advancers,
       count(*) FILTER (day_return < 0) AS decliners, avg(day_return) AS mean_return,
       100 * product(1 + avg(day_return)) OVER (ORDER BY bar_day) AS index_level
FROM day_closes SEMI JOIN ticker_universe USING (ticker)
WHERE day_return IS NOT NULL
GROUP BY bar_day

-- Uses: day_closes
SELECT ticker, count(*) AS return_count,
       if(min(market) < max(market), regr_slope(day_return, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(day_return, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(day_return) < max(day_return), corr(day_return, market), NULL)
           AS correlation
FROM (SELECT *, avg(day_return) OVER (PARTITION BY bar_day) AS market FROM day_closes WHERE day_return IS NOT NULL)
GROUP BY ticker
HAVING count(*) >= 20

-- Uses: day_closes
WITH liquid AS (
    SELECT * FROM day_closes
    WHERE day_return IS NOT NULL AND ticker IN (
        SELECT ticker FROM stored_bars GROUP BY ticker ORDER BY coalesce(sum(volume), 0) DESC, ticker LIMIT 500
    )
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       covar_samp(a.day_return, b.day_return) AS covariance,
       if(min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return),
          corr(a.day_return, b.day_return), NULL) AS correlation
FROM liquid a JOIN liquid b ON a.bar_day = b.bar_day AND a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 20

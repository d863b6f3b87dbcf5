SELECT ticker, date AS bar_time, coalesce(sum(shares) OVER recent, 0)::BIGINT AS frame_volume,
       sum(price * shares) OVER recent / nullif(frame_volume, 0) AS vwap,
       shares / nullif(avg(shares) OVER recent, 0) AS relative_volume
FROM (SELECT *, (open + high + low + close) / 4 AS price, if(price IS NULL, NULL, volume) AS shares FROM stored_bars)
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING)

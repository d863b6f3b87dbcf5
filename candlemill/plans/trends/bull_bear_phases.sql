-- Uses: day_closes
WITH RECURSIVE closes AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_day) AS step FROM day_closes
), walk AS (
    SELECT ticker, step, bar_day, false AS turned, 1 AS phase_no, close AS extreme FROM closes WHERE step = 1
    UNION ALL
    SELECT c.ticker, c.step, c.bar_day,
           if(phase_no % 2 = 1, close <= 0.8::DOUBLE * extreme, close >= 1.2::DOUBLE * extreme) AS turns,
           phase_no + turns::INT,
           CASE WHEN turns THEN close WHEN phase_no % 2 = 1 THEN greatest(extreme, close) ELSE least(extreme, close) END
    FROM walk w JOIN closes c ON c.ticker = w.ticker AND c.step = w.step + 1
)
SELECT ticker, phase_no, if(phase_no % 2 = 1, 'bull', 'bear') AS kind, min(bar_day) AS start_day,
       max(bar_day) AS end_day, count(*) AS day_count, arg_max(extreme, bar_day) AS extreme_close
FROM walk
GROUP BY ALL

WITH RECURSIVE closes AS (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step
    FROM stored_bars WHERE close > 0 AND isfinite(close)
), averages AS (
    SELECT ticker, step, date, close AS fast, close AS slow, 0::DOUBLE AS signal FROM closes WHERE step = 1
    UNION ALL
    SELECT c.ticker, c.step, c.date, fast + 2 / 13 * (close - fast) AS next_fast,
           slow + 2 / 27 * (close - slow) AS next_slow, signal + 2 / 10 * (next_fast - next_slow - signal)
    FROM averages a JOIN closes c ON c.ticker = a.ticker AND c.step = a.step + 1
)
SELECT ticker, date AS bar_time, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal FROM averages

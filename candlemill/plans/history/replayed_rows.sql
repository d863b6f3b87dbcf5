-- Applies the `accepted` rows to `history` one after another, keeping the bar held before and after each.
WITH RECURSIVE arrivals AS (
    SELECT date, ticker, batch_id, struct_pack(open, high, low, close, volume, curr_timestamp) AS bar,
           row_number() OVER (PARTITION BY date, ticker ORDER BY batch_id) AS step
    FROM accepted
), starts AS (
    SELECT date, ticker, bar
    FROM (SELECT DISTINCT date, ticker FROM accepted)
    LEFT JOIN (SELECT *, struct_pack(open, high, low, close, volume, curr_timestamp) AS bar FROM history)
        USING (date, ticker)
), replay AS (
    SELECT date, ticker, 0::BIGINT AS step, NULL::BIGINT AS batch_id, bar, bar AS held, 'stored' AS effect, bar AS kept
    FROM starts
    UNION ALL
    SELECT a.date, a.ticker, a.step, a.batch_id, a.bar, r.kept,
           CASE WHEN r.kept IS NULL THEN 'insert'
                WHEN r.kept.open != a.bar.open OR r.kept.high != a.bar.high OR r.kept.low != a.bar.low
                     OR r.kept.close != a.bar.close OR r.kept.volume != a.bar.volume THEN 'update'
                ELSE 'unchanged' END AS outcome,
           if(outcome = 'unchanged', r.kept, a.bar)
    FROM replay r JOIN arrivals a ON a.date = r.date AND a.ticker = r.ticker AND a.step = r.step + 1
)
SELECT * FROM replay WHERE step > 0

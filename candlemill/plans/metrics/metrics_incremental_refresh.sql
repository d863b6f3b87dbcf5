-- Uses: bars_upsert AS bars, metric_rows
WITH changed AS (
    SELECT ticker, date AS bar_time, true AS is_changed FROM (SELECT * FROM bars EXCEPT SELECT * FROM stored_bars)
)
SELECT metric_rows.*, is_changed IS NOT NULL AS bar_changed
FROM metric_rows LEFT JOIN changed USING (ticker, bar_time)
QUALIFY bool_or(is_changed) OVER (PARTITION BY ticker ORDER BY bar_time ROWS 10 PRECEDING)

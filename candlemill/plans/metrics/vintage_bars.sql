-- The last eleven bars of a ticker just after each batch that changes it, each state under a ticker name of its own.
-- Uses: bar_version_history
SELECT date, batch_id || ' ' || ticker AS ticker, open, high, low, close, volume, curr_timestamp
FROM (SELECT DISTINCT from_batch_id AS batch_id, ticker FROM bar_version_history WHERE from_batch_id IS NOT NULL) loads
JOIN bar_version_history USING (ticker)
WHERE coalesce(from_batch_id <= batch_id, true) AND coalesce(batch_id < to_batch_id, true)
QUALIFY row_number() OVER (PARTITION BY batch_id, loads.ticker ORDER BY date DESC) <= 11

-- The bars of `history` and every insert and update that the `accepted` rows make, in order.
-- Uses: replayed_rows
SELECT * EXCLUDE (batch_id), (row_number() OVER versions)::INT AS version_no, batch_id AS from_batch_id,
       lead(batch_id) OVER versions AS to_batch_id, to_batch_id IS NULL AS is_current
FROM (
    SELECT *, NULL::BIGINT AS batch_id FROM history
    UNION ALL
    SELECT date, ticker, bar.*, batch_id FROM replayed_rows WHERE effect != 'unchanged'
)
WINDOW versions AS (PARTITION BY date, ticker ORDER BY batch_id NULLS FIRST)

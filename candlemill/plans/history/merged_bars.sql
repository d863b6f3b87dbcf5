-- The table after the `accepted` rows are applied to `history`.
-- Uses: bar_versions
SELECT date, ticker, open, high, low, close, volume, curr_timestamp FROM bar_versions WHERE is_current

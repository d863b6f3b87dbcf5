-- The bars of each delivery as one batch.
-- Uses: payload_bars
SELECT delivery_id AS batch_id, date, ticker, open, high, low, close, volume, curr_timestamp FROM payload_bars

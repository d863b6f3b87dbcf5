-- Per key, the sound bar that the service sent last.
-- Uses: payload_bars
SELECT * FROM payload_bars
WHERE COLUMNS(*) IS NOT NULL AND least(open, high, low, close, volume) >= 0
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY delivery_id DESC, response_id DESC, date_text DESC) = 1

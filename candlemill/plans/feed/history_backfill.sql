-- Uses: newest_fetched_bars
SELECT date, ticker, open, high, low, close, volume, curr_timestamp, delivery_id, response_id
FROM newest_fetched_bars ANTI JOIN stored_bars USING (date, ticker)

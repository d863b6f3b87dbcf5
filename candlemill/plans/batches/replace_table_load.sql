SELECT row_number() OVER (ORDER BY ticker, date DESC, batch_id, open, high, low, close, volume, curr_timestamp) - 1
           AS index,
       *
FROM batch_bars

SELECT batch_id,
       (row_number() OVER (PARTITION BY batch_id
                           ORDER BY ticker, date DESC, open, high, low, close, volume, curr_timestamp))::INT AS row_no,
       * EXCLUDE (batch_id)
FROM batch_bars
QUALIFY row_no <= 5

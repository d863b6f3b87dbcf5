-- Uses: typed_batches AS batches, stored_history AS history, accepted, replayed_rows
SELECT batch_id, effect AS change_type, date, ticker, bar.*,
       held.open AS old_open, held.high AS old_high, held.low AS old_low, held.close AS old_close,
       held.volume AS old_volume, held.curr_timestamp AS old_curr_timestamp
FROM replayed_rows
WHERE effect != 'unchanged'

-- Uses: typed_batches AS batches, stored_history AS history, accepted, merged_bars
SELECT * FROM merged_bars

-- Uses: typed_batches AS batches, empty_history AS history, accepted, merged_bars
SELECT * FROM merged_bars

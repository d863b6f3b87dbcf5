-- Uses: delivery_batches AS batches, stored_history AS history, accepted, merged_bars AS bars, metric_rows
SELECT * FROM metric_rows

-- Uses: typed_batches AS batches, stored_history AS history, accepted, bar_versions
SELECT * FROM bar_versions

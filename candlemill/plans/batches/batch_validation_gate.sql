-- Uses: typed_batches AS batches, verdicts
SELECT * FROM verdicts

-- The batches that await merging.
SELECT * FROM batch_bars

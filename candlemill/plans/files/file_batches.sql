-- The bars of each file without errors as one batch.
-- Uses: csv_bars, csv_validation_report
SELECT file_id AS batch_id, date, ticker, open, high, low, close, volume, curr_timestamp
FROM csv_bars ANTI JOIN csv_validation_report USING (file_id)

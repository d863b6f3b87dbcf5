-- Uses: unquarantined_rows AS accepted, stored_history AS history, merged_bars
SELECT * FROM merged_bars

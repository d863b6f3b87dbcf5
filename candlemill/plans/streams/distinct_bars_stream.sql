SELECT DISTINCT * FROM (SELECT * EXCLUDE (batch_id, curr_timestamp) FROM batch_bars)
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))

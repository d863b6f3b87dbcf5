-- The batch rows without a null, NaN or negative value.
SELECT * FROM batch_bars
WHERE COLUMNS(*) IS NOT NULL AND least(open, high, low, close, volume) >= 0
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))

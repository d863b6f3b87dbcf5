-- Uses: typed_batches AS batches, stored_history AS history, accepted, merged_bars
SELECT date, ticker, v.open, v.high, v.low, v.close, v.volume, v.curr_timestamp,
       NOT is_current AS superseded, m.close AS current_close
FROM bar_versions v JOIN merged_bars m USING (date, ticker)
WHERE v.curr_timestamp <= TIMESTAMP '2025-03-15'
QUALIFY version_no = max(version_no) OVER (PARTITION BY date, ticker)

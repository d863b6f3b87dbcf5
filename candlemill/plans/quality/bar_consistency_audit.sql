WITH faults AS (
    SELECT date, ticker, unnest([
        if(open + high + low + close + volume IS NULL, 'missing_value', NULL),
        if(least(open, high, low, close) <= 0, 'non_positive_price', NULL),
        if(volume <= 0, 'non_positive_volume', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open NOT BETWEEN low AND high, 'open_outside_range', NULL),
        if(close NOT BETWEEN low AND high, 'close_outside_range', NULL),
        if(date::DATE NOT IN (SELECT trading_day FROM trading_days), 'closed_day', NULL)
    ]) AS rule
    FROM (SELECT date, ticker, volume, nullif(COLUMNS('^(open|high|low|close)$'), 'NaN'::DOUBLE) AS "\1"
          FROM stored_bars)
)
SELECT * FROM faults WHERE rule IS NOT NULL

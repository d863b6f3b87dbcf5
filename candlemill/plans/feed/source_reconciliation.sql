-- Uses: newest_fetched_bars, csv_bars
WITH newest_file_bars AS (
    SELECT * FROM csv_bars
    WHERE COLUMNS(*) IS NOT NULL AND least(open, high, low, close, volume) >= 0
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY file_id DESC, row_no DESC) = 1
), compared AS (
    SELECT date, ticker, a.close AS api_close, c.close AS csv_close,
           nullif(concat_ws(',', if(a.open != c.open, 'open', NULL), if(a.high != c.high, 'high', NULL),
                            if(a.low != c.low, 'low', NULL), if(a.close != c.close, 'close', NULL),
                            if(a.volume != c.volume, 'volume', NULL)), '') AS differing_columns
    FROM newest_fetched_bars a FULL JOIN newest_file_bars c USING (date, ticker)
)
SELECT date, ticker,
       CASE WHEN csv_close IS NULL THEN 'api_only' WHEN api_close IS NULL THEN 'csv_only'
            WHEN differing_columns IS NULL THEN 'equal' ELSE 'different' END AS status,
       differing_columns, api_close, csv_close
FROM compared

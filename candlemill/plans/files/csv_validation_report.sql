-- Uses: csv_load_status
WITH required AS (
    SELECT file_id, unnest(range(6)) AS place, unnest(['Ticker', 'Open', 'High', 'Low', 'Close', 'Volume']) AS name,
           unnest(['string', 'double', 'double', 'double', 'double', 'bigint']) AS expected
    FROM csv_load_status WHERE status = 'ok'
), present AS (
    SELECT file_id, name, min(number) AS lowest,
           CASE WHEN bool_and(is_integer) FILTER (row_no > 0) THEN 'bigint'
                WHEN bool_and(number IS NOT NULL OR text IS NULL) FILTER (row_no > 0) THEN 'double'
                ELSE 'string' END AS found
    FROM csv_cells WHERE is_bound GROUP BY ALL
), checked AS (
    SELECT * FROM required LEFT JOIN present USING (file_id, name)
), errors AS (
    SELECT file_id, 0 AS rank, 'required_columns' AS rule, NULL AS column_name,
           'Missing required columns: ' || string_agg(name, ', ' ORDER BY place) AS message
    FROM checked WHERE found IS NULL GROUP BY file_id
    UNION ALL
    SELECT DISTINCT file_id, 10, 'missing_values', NULL, 'Data contains missing values.'
    FROM csv_cells SEMI JOIN required USING (file_id) WHERE row_no > 0 AND text IS NULL
    UNION ALL
    SELECT file_id, 20 + place, 'non_negative', name, format('Column ''{}'' contains negative values.', name)
    FROM checked WHERE expected != 'string' AND found != 'string' AND lowest < 0
    UNION ALL
    SELECT file_id, 30 + place, 'column_types', name,
           format('Column ''{}'' has incorrect data type. Expected: {}, Found: {}', name, expected, found)
    FROM checked WHERE found != expected
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY rank))::INT AS seq, rule, column_name, message
FROM errors

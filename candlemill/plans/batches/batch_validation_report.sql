-- Uses: typed_batches AS batches, verdicts
WITH lowest AS (
    SELECT batch_id, unnest(range(1, 6)) AS rank, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS name,
           unnest([min(open), min(high), min(low), min(close), min(volume)]) AS value
    FROM batches GROUP BY batch_id
), errors AS (
    SELECT batch_id, 0 AS rank, 'missing_values' AS rule, NULL AS column_name,
           'Data contains missing values.' AS message
    FROM verdicts WHERE missing_rows > 0
    UNION ALL
    SELECT batch_id, rank, 'non_negative', name, format('Column ''{}'' contains negative values.', name)
    FROM lowest WHERE value < 0
)
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY rank))::INT AS seq, rule, column_name, message
FROM errors

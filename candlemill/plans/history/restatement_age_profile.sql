-- Uses: typed_batches AS batches, stored_history AS history, accepted, replayed_rows
SELECT (bar.curr_timestamp::DATE - date::DATE)::INT AS age_days,
       count(*) FILTER (effect = 'insert') AS inserted_count,
       count(*) FILTER (effect = 'update') AS updated_count,
       count(*) FILTER (effect = 'unchanged') AS unchanged_count
FROM replayed_rows
GROUP BY ALL

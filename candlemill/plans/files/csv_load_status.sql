-- Uses: csv_cells
SELECT file_id,
       CASE WHEN count(name) = 0 THEN 'no_content'
            WHEN bool_or(too_long) THEN 'too_many_fields'
            WHEN NOT (bool_or(name = 'Date') AND bool_or(name = 'curr_timestamp')) THEN 'no_time_column'
            WHEN bool_or(row_no > 0 AND is_bound AND name IN ('Date', 'curr_timestamp')
                         AND text IS NOT NULL AND moment IS NULL) THEN 'bad_time'
            ELSE 'ok' END AS status,
       coalesce(max(row_no), 0) AS row_count,
       (count(*) FILTER (row_no = 0))::INT AS column_count
FROM csv_files LEFT JOIN csv_cells USING (file_id)
GROUP BY file_id

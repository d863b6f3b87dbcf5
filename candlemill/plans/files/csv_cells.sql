-- Every cell of every file under its header's name. The header is row 0, and a missing cell has null text.
WITH files AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line != '']
               AS lines
    FROM csv_files
), lines AS (
    SELECT file_id, row_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM files)
), cells AS (
    SELECT file_id, data.row_no, data.fields, len(data.fields) > len(head.fields) AS too_long,
           unnest(head.fields) AS name, generate_subscripts(head.fields, 1) AS place
    FROM lines data JOIN lines head USING (file_id)
    WHERE head.row_no = 0
)
SELECT file_id, row_no, too_long, name, place = min(place) OVER (PARTITION BY file_id, name) AS is_bound,
       if(fields[place] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, fields[place]) AS text,
       if(regexp_full_match(trim(text), '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(text AS DOUBLE), NULL) AS number,
       coalesce(regexp_full_match(trim(text), '[+-]?\d+'), false) AS is_integer,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T][\d:.]+)?'), try_cast(text AS TIMESTAMP), NULL) AS moment
FROM cells

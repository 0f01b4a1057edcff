WITH cells AS (
    SELECT file_name, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell
    FROM {{split_lines}}
    WHERE len(cells) = 16 AND NOT ends_with(cells[1], 'Campaign_ID')
), counts AS (
    SELECT file_name, column_no, count(*) AS n_cells,
           count(*) FILTER (cell = '') AS n_empty,
           count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL)
               AS n_whole,
           count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')) AS n_numbers,
           count(*) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND year(try_cast(cell AS DATE)) > 0) AS n_dates
    FROM cells GROUP BY ALL
)
SELECT file_name, column_no,
       CASE n_cells - n_empty
           WHEN 0 THEN 'null' WHEN n_whole THEN 'bigint' WHEN n_numbers THEN 'double' WHEN n_dates THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       n_cells, n_empty, n_numbers, n_dates
FROM counts

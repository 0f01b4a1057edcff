-- The lines that should hold a record, with their unquoted cells; null cells if the quoting is broken.
SELECT file_name, delivered_on, line_no, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS cells
FROM campaign_csv_lines
WHERE file_name LIKE '%.csv' AND line_no <> 1 AND line_text <> ''

SELECT * EXCLUDE (file_name) REPLACE (
    conversion_rate::FLOAT AS conversion_rate, roi::FLOAT AS roi,
    regexp_replace(acquisition_cost, '[$,]', '', 'g') AS acquisition_cost
)
FROM {{weekly_csv_ingest}}
WHERE COLUMNS(*) IS NOT NULL

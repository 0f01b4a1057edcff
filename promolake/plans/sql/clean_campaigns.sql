SELECT DISTINCT *,
       regexp_extract(target_audience, 'women|men|all') AS gender,
       regexp_extract(target_audience, '\d+-\d+') AS age_group
FROM {{valid_reports}}

WITH campaigns_raw AS (SELECT * EXCLUDE (file_name) FROM {{weekly_csv_ingest}}),
     campaign_facts AS {{fact_marketing}},
     dimension_members AS {{listed_members}}
SELECT * FROM {{subs_by_channel}}

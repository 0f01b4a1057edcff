SELECT 'fact' AS model, *, failures = 0 AS passed
FROM (
    SELECT column_name, 'not_null' AS test_name, failures FROM {{not_null_failures}}
    UNION ALL
    SELECT 'campaign_id,date', 'unique', count(*) FROM {{dq_unique_combo}}
)

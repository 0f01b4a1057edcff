WITH new_facts AS (
    SELECT * FROM {{fact_marketing}} ANTI JOIN campaign_facts USING (campaign_id) WHERE campaign_id IS NOT NULL
), all_facts AS (
    SELECT * FROM campaign_facts UNION ALL SELECT * FROM new_facts
)
SELECT *, EXISTS (FROM new_facts WHERE date_trunc('month', date)::DATE IS NOT DISTINCT FROM month_date) AS refreshed
FROM (WITH campaign_facts AS (SELECT * FROM all_facts) SELECT * FROM {{subs_by_channel}})

WITH incoming AS (
    SELECT *, date_trunc('month', date)::DATE AS month_date FROM {{fact_marketing}} WHERE date IS NOT NULL
),
     earlier AS (SELECT *, date_trunc('month', date)::DATE AS month_date FROM campaign_facts)
SELECT month_date, origin, count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns,
       sum(clicks)::BIGINT AS total_clicks, sum(acquisition_cost)::DECIMAL(28, 2) AS total_cost
FROM (
    SELECT *, if(month_date IN (SELECT month_date FROM earlier), 'replaced', 'added') AS origin FROM incoming
    UNION ALL
    SELECT *, 'untouched' FROM earlier ANTI JOIN incoming USING (month_date)
)
GROUP BY ALL

SELECT *, date_trunc('month', date)::DATE AS month_date FROM {{stg_fact_campaign}}

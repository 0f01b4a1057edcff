WITH outcomes AS (
    SELECT trim(lower(company), ' ') AS company, 1 AS n_rows,
           CASE WHEN conversion_rate IS NULL THEN 'conversion_rate_null'
                WHEN conversion_rate < 0 THEN 'conversion_rate_negative'
                WHEN roi IS NULL THEN 'roi_null'
                WHEN roi < 0 THEN 'roi_negative'
                WHEN clicks IS NULL THEN 'clicks_null'
                WHEN clicks < 0 THEN 'clicks_negative'
                WHEN impressions IS NULL THEN 'impressions_null'
                WHEN impressions < 0 THEN 'impressions_negative'
                WHEN engagement_score IS NULL THEN 'engagement_score_null'
                WHEN engagement_score < 0 THEN 'engagement_score_negative'
                ELSE 'duplicate' END AS outcome
    FROM campaigns_raw
    UNION ALL
    SELECT company, unnest([1, -1]), unnest(['kept', 'duplicate']) FROM {{clean_campaigns}}
)
SELECT company, outcome, sum(n_rows)::BIGINT AS n_rows FROM outcomes GROUP BY ALL HAVING sum(n_rows) > 0

WITH totals AS (
    SELECT delivered_on, count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns,
           sum(clicks)::BIGINT AS total_clicks
    FROM {{accepted_records}} GROUP BY ALL
)
SELECT 'before' AS stage, * FROM totals WHERE delivered_on < (SELECT max(delivered_on) FROM totals)
UNION ALL
SELECT 'after', * FROM totals

WITH marked AS (
    SELECT campaign_id, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY campaign_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS follows_gap
    FROM campaign_messages
)
SELECT campaign_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY campaign_id ORDER BY sent_at) AS burst_no FROM marked)
GROUP BY campaign_id, burst_no

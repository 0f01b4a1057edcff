WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS n_messages FROM campaign_messages
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT coalesce(b.campaign_id, s.campaign_id) AS campaign_id,
       CASE WHEN count(s.campaign_id) = 0 THEN 'batch_only'
            WHEN count(b.campaign_id) = 0 THEN 'stream_only'
            WHEN bool_or(b.clicks = s.clicks AND b.impressions = s.impressions
                         AND b.engagement_score = s.engagement_score) THEN 'match'
            ELSE 'mismatch' END AS status,
       count(b.campaign_id) AS batch_rows, coalesce(max(n_messages), 0) AS stream_rows,
       max(b.clicks) AS batch_clicks, max(s.clicks) AS stream_clicks
FROM (SELECT * FROM campaigns_raw WHERE campaign_id IS NOT NULL) AS b
FULL JOIN latest AS s ON b.campaign_id = s.campaign_id
GROUP BY 1

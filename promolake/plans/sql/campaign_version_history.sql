WITH marked AS (
    SELECT *, (conversion_rate, roi, clicks, impressions, engagement_score) AS figures,
           figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY campaign_id ORDER BY sent_at, message_id) AS is_new
    FROM campaign_messages
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY campaign_id ORDER BY sent_at, message_id)::BIGINT AS version_no
    FROM marked
)
SELECT campaign_id, version_no, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY campaign_id ORDER BY version_no) AS valid_to,
       conversion_rate, roi, clicks, impressions, engagement_score, count(*) AS n_messages
FROM numbered
GROUP BY campaign_id, version_no, conversion_rate, roi, clicks, impressions, engagement_score

WITH listed AS (
    SELECT *, dense_rank() OVER (ORDER BY delivered_on) AS delivery_no
    FROM {{accepted_records}} WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivered_on, campaign_id ORDER BY file_name DESC, line_no DESC) = 1
), compared AS (
    SELECT coalesce(a.delivery_no, b.delivery_no + 1) AS delivery_no,
           coalesce(a.campaign_id, b.campaign_id) AS campaign_id,
           CASE WHEN b.campaign_id IS NULL THEN 'added' WHEN a.campaign_id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           concat_ws(',',
               if(a.company <> b.company, 'company', NULL),
               if(a.campaign_type <> b.campaign_type, 'campaign_type', NULL),
               if(a.target_audience <> b.target_audience, 'target_audience', NULL),
               if(a.duration <> b.duration, 'duration', NULL),
               if(a.channel_used <> b.channel_used, 'channel_used', NULL),
               if(a.conversion_rate IS DISTINCT FROM b.conversion_rate, 'conversion_rate', NULL),
               if(a.acquisition_cost <> b.acquisition_cost, 'acquisition_cost', NULL),
               if(a.roi IS DISTINCT FROM b.roi, 'roi', NULL),
               if(a.location <> b.location, 'location', NULL),
               if(a.language <> b.language, 'language', NULL),
               if(a.clicks IS DISTINCT FROM b.clicks, 'clicks', NULL),
               if(a.impressions IS DISTINCT FROM b.impressions, 'impressions', NULL),
               if(a.engagement_score IS DISTINCT FROM b.engagement_score, 'engagement_score', NULL),
               if(a.customer_segment <> b.customer_segment, 'customer_segment', NULL),
               if(a.date <> b.date, 'date', NULL)) AS differing
    FROM listed AS a
    FULL JOIN listed AS b ON a.campaign_id = b.campaign_id AND a.delivery_no = b.delivery_no + 1
)
SELECT delivered_on, campaign_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared JOIN (SELECT DISTINCT delivery_no, delivered_on FROM listed) USING (delivery_no)
WHERE change_type <> 'changed' OR differing <> ''

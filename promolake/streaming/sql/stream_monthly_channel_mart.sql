SELECT date_trunc('month', date)::DATE AS month_date, member_name AS channel_type, count(*) AS total_campaigns,
       avg(conversion_rate) AS avg_conversion_rate, avg(engagement_score) AS avg_engagement_score, avg(roi) AS avg_roi,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions
FROM {{latest_valid_reports}}
LEFT JOIN {{listed_members}} ON dimension = 'channel' AND lower(member_name) = channel_used
GROUP BY ALL

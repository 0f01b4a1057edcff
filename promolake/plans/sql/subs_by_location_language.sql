SELECT month_date, location, language_type, count(DISTINCT campaign_id) AS total_campaigns,
       avg(roi) AS avg_roi, avg(conversion_rate) AS avg_conversion_rate,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks
FROM {{named_facts}} GROUP BY ALL

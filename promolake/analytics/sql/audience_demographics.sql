SELECT gender, age_group, count(DISTINCT campaign_id) AS total_campaigns, sum(clicks)::BIGINT AS total_clicks,
       sum(clicks) / nullif(sum(impressions), 0) AS click_through_rate,
       avg(conversion_rate) AS avg_conversion_rate, avg(roi) AS avg_roi
FROM {{clean_campaigns}} GROUP BY gender, age_group

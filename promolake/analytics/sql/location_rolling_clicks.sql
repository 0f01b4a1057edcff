SELECT location, date, sum(clicks)::BIGINT AS day_clicks,
       (sum(sum(clicks)) OVER four_weeks)::BIGINT AS clicks_28d,
       (sum(sum(impressions)) OVER four_weeks)::BIGINT AS impressions_28d,
       clicks_28d / nullif(impressions_28d, 0) AS click_through_28d
FROM {{clean_campaigns}} WHERE date IS NOT NULL
GROUP BY location, date
WINDOW four_weeks AS (PARTITION BY location ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)

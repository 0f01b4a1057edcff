SELECT month_date, coalesce(bucket, 'Undefined') AS duration_bucket, count(DISTINCT campaign_id) AS total_campaigns,
       avg(conversion_rate) AS avg_conversion_rate, sum(clicks)::BIGINT AS total_clicks
FROM {{named_facts}}
LEFT JOIN (VALUES (15, 'Short'), (30, 'Medium'), (45, 'Long'), (60, 'Extra-long')) AS buckets (duration, bucket)
    USING (duration)
GROUP BY ALL

SELECT month_date, customer_segment_type, count(DISTINCT campaign_id) AS total_campaigns,
       avg(roi) AS avg_roi, avg(acquisition_cost) AS avg_acquisition_cost, sum(clicks)::BIGINT AS total_clicks
FROM {{named_facts}} GROUP BY ALL

SELECT grouping(month_date, company_name, channel_type, customer_segment_type)::INT AS rolled_up,
       month_date, company_name, channel_type, customer_segment_type,
       count(*) AS n_rows, count(DISTINCT campaign_id) AS total_campaigns,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       sum(acquisition_cost)::DECIMAL(28, 2) AS total_cost, avg(roi) AS avg_roi
FROM {{named_facts}}
GROUP BY CUBE (month_date, company_name, channel_type, customer_segment_type) HAVING count(*) > 0

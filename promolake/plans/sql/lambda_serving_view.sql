SELECT date_trunc('month', date)::DATE AS month_date, member_name AS channel_type,
       count(*) - count(message_id) AS batch_rows, count(message_id) AS stream_rows,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions, avg(roi) AS avg_roi
FROM {{stream_fact_upsert}}
LEFT JOIN dimension_members ON dimension = 'channel' AND member_id = channel_id
GROUP BY ALL

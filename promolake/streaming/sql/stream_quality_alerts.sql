SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) - to_hours(hours_back) AS window_start,
       trim(lower(company), ' ') AS company, count(*) AS n_messages,
       count(*) FILTER (conversion_rate < 0 OR roi < 0 OR clicks < 0 OR impressions < 0 OR engagement_score < 0)
           AS n_invalid,
       10 * n_invalid > n_messages AS alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM campaign_messages)
GROUP BY 1, 2

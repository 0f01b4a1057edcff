WITH reports AS (
    SELECT * EXCLUDE (message_id, received_at), count(*) AS n_copies, min(received_at) AS first_arrival
    FROM campaign_messages GROUP BY ALL
)
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS window_start,
       trim(lower(channel_used), ' ') AS channel_used,
       sum(n_copies)::BIGINT AS n_messages, count(*) AS n_reports, count(DISTINCT campaign_id) AS n_campaigns,
       count(*) FILTER (first_arrival > sent_at + INTERVAL 10 MINUTE) AS late_reports
FROM reports GROUP BY 1, 2

WITH days AS (
    SELECT campaign_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_on, clicks, impressions
    FROM campaign_messages WHERE clicks >= 0 AND impressions >= 0
    QUALIFY row_number() OVER (PARTITION BY campaign_id, sent_on ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT *, clicks::BIGINT - lag(clicks, 1, 0) OVER by_day AS new_clicks,
       impressions::BIGINT - lag(impressions, 1, 0) OVER by_day AS new_impressions
FROM days WINDOW by_day AS (PARTITION BY campaign_id ORDER BY sent_on)

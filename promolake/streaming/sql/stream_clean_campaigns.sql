WITH campaigns_raw AS (SELECT * EXCLUDE (message_id, sent_at, received_at) FROM {{widened_messages}})
SELECT * FROM {{clean_campaigns}}

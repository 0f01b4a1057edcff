-- Each campaign's latest message among those that cleaning keeps, cleaned.
WITH campaigns_raw AS {{widened_messages}}
SELECT * FROM {{valid_reports}}
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY sent_at DESC, message_id DESC) = 1

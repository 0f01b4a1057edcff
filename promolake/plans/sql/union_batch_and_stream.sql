SELECT * REPLACE (regexp_replace(acquisition_cost, '[$,]', '', 'g') AS acquisition_cost)
FROM (
    SELECT 'batch' AS origin, NULL::BIGINT AS message_id, NULL::TIMESTAMPTZ AS sent_at, * FROM campaigns_raw
    UNION ALL BY NAME
    SELECT 'stream' AS origin, * EXCLUDE (received_at) FROM campaign_messages
)

WITH checked AS (
    SELECT campaign_id, date, list_where(
        ['campaign_id', 'date', 'channel_id', 'company_id', 'audience_id', 'language_id', 'customer_segment_id',
         'campaign_type_id'],
        [campaign_id IS NULL, date IS NULL, channel_id IS NULL, company_id IS NULL, audience_id IS NULL,
         language_id IS NULL, customer_segment_id IS NULL, campaign_type_id IS NULL]
    ) AS missing
    FROM campaign_facts
)
SELECT campaign_id, date, array_to_string(missing, ',') AS missing_columns, len(missing)::INT AS n_missing
FROM checked WHERE len(missing) > 0

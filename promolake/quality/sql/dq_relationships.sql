SELECT campaign_id, date, dimension, member_id AS missing_id
FROM (
    SELECT campaign_id, date,
           unnest(['campaign_type', 'company', 'audience', 'channel', 'language', 'customer_segment']) AS dimension,
           unnest([campaign_type_id, company_id, audience_id, channel_id, language_id, customer_segment_id])
               AS member_id
    FROM campaign_facts
)
ANTI JOIN dimension_members USING (dimension, member_id)
WHERE member_id IS NOT NULL

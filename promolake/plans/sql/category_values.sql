-- Six rows per landed record: its normalised value in each dimension.
SELECT unnest(['campaign_type', 'company', 'audience', 'channel', 'language', 'customer_segment']) AS dimension,
       trim(lower(unnest([campaign_type, company, target_audience, channel_used, language, customer_segment])), ' ')
           AS value,
       conversion_rate >= 0 AND roi >= 0 AND clicks >= 0 AND impressions >= 0 AND engagement_score >= 0 AS is_valid
FROM campaigns_raw

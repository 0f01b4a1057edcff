-- The landed records under every cleaning rule but de-duplication.
SELECT * REPLACE (
    trim(lower(company), ' ') AS company,
    trim(lower(campaign_type), ' ') AS campaign_type,
    trim(lower(target_audience), ' ') AS target_audience,
    trim(lower(channel_used), ' ') AS channel_used,
    trim(lower(location), ' ') AS location,
    trim(lower(language), ' ') AS language,
    trim(lower(customer_segment), ' ') AS customer_segment,
    if(conversion_rate > 1, conversion_rate / 100, conversion_rate) AS conversion_rate
)
FROM {{typed_records}}
WHERE conversion_rate >= 0 AND roi >= 0 AND clicks >= 0 AND impressions >= 0 AND engagement_score >= 0

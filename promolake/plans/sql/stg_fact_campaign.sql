SELECT campaign_id, campaign_type_name, company_name, audience_type, duration, channel_type, conversion_rate,
       acquisition_cost, roi, language_type, clicks, impressions, engagement_score, customer_segment_type, date
FROM {{named_facts}}

SELECT campaign_id, company_name, audience_type, duration, channel_type, conversion_rate, acquisition_cost, roi,
       language_type, clicks, location, impressions, engagement_score, customer_segment_type, date
FROM {{named_facts}}

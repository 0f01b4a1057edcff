SELECT campaign_id, date, location, acquisition_cost, conversion_rate, roi, clicks, impressions
FROM {{named_facts}}
WHERE company_name = 'TechCorp' AND channel_type = 'Email' AND date BETWEEN '2023-01-01' AND '2023-03-31'

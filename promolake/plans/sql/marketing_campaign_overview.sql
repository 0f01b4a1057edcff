SELECT campaign_type_name, company_name, audience_type,
       count(*) FILTER (clicks > 0) AS successful_campaigns,
       count(*) FILTER (clicks = 0) AS unsuccessful_campaigns
FROM {{named_facts}} GROUP BY ALL

SELECT campaign_type_name, company_name,
       count(*) FILTER (roi > 0) AS positive_roi_campaigns,
       count(*) FILTER (roi <= 0) AS negative_roi_campaigns
FROM {{named_facts}} GROUP BY ALL

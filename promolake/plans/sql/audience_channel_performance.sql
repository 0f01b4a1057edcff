SELECT channel_type, audience_type,
       count(*) FILTER (impressions > 0) AS campaigns_with_impressions,
       count(*) FILTER (impressions = 0) AS campaigns_without_impressions
FROM {{named_facts}} GROUP BY ALL

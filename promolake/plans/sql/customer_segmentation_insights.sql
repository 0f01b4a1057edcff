SELECT customer_segment_type, language_type,
       count(*) FILTER (conversion_rate > 0.05) AS high_conversion_campaigns,
       count(*) FILTER (conversion_rate <= 0.05) AS low_conversion_campaigns
FROM {{named_facts}} GROUP BY ALL

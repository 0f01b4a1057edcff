SELECT channel_type, campaign_type_name, count(*) AS n_rows, sum(acquisition_cost)::DECIMAL(28, 2) AS total_cost,
       sum(clicks) / nullif(sum(impressions), 0) AS click_through_rate,
       total_cost::DOUBLE / nullif(sum(clicks), 0) AS cost_per_click,
       sum(clicks * conversion_rate) AS conversions,
       total_cost::DOUBLE / nullif(conversions, 0) AS cost_per_conversion
FROM {{named_facts}}
WHERE clicks >= 0 AND impressions >= 0 AND acquisition_cost >= 0 AND conversion_rate BETWEEN 0 AND 1
GROUP BY 1, 2

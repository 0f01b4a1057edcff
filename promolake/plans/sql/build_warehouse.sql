WITH carried AS (
    SELECT unnest(['campaign_type', 'company', 'audience', 'channel', 'language', 'customer_segment']) AS dimension,
           unnest([campaign_type_id, company_id, audience_id, channel_id, language_id, customer_segment_id])
               AS member_id,
           clicks
    FROM {{fact_marketing}}
)
SELECT CASE dimension WHEN 'campaign_type' THEN 'dim_campaign' WHEN 'audience' THEN 'dim_target_audience'
                      ELSE 'dim_' || dimension END AS dim_table,
       member_name, member_id, count(clicks) AS fact_rows, coalesce(sum(clicks), 0)::BIGINT AS total_clicks
FROM {{dimension_rows}} LEFT JOIN carried USING (dimension, member_id)
GROUP BY ALL

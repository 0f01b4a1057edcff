WITH winners AS (
    SELECT * FROM {{fact_marketing}} WHERE campaign_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY campaign_id
        ORDER BY date DESC, impressions DESC, campaign_type_id DESC, company_id DESC, audience_id DESC, duration DESC,
                 channel_id DESC, conversion_rate DESC, acquisition_cost DESC, roi DESC, location DESC,
                 language_id DESC, clicks DESC, engagement_score DESC, customer_segment_id DESC
    )
)
SELECT *, if(campaign_id IN (SELECT campaign_id FROM campaign_facts), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM campaign_facts ANTI JOIN winners USING (campaign_id)

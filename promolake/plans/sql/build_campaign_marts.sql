SELECT 'marketing_campaign_overview' AS mart, campaign_type_name AS group_1, company_name AS group_2,
       audience_type AS group_3, successful_campaigns AS first_count, unsuccessful_campaigns AS second_count
FROM {{marketing_campaign_overview}}
UNION ALL SELECT 'audience_channel_performance', #1, #2, NULL, #3, #4 FROM {{audience_channel_performance}}
UNION ALL SELECT 'customer_segmentation_insights', #1, #2, NULL, #3, #4 FROM {{customer_segmentation_insights}}
UNION ALL SELECT 'campaign_effectiveness_roi', #1, #2, NULL, #3, #4 FROM {{campaign_effectiveness_roi}}
UNION ALL SELECT 'time_based_campaign_insights', #1::TEXT, #2::TEXT, NULL, #3, #4 FROM {{time_based_campaign_insights}}

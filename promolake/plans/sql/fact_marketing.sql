WITH ids AS (SELECT dimension, lower(member_name) AS name, member_id FROM {{listed_members}})
SELECT campaign_id,
       (SELECT member_id FROM ids WHERE dimension = 'campaign_type' AND name = campaign_type) AS campaign_type_id,
       (SELECT member_id FROM ids WHERE dimension = 'company' AND name = company) AS company_id,
       (SELECT member_id FROM ids WHERE dimension = 'audience' AND name = target_audience) AS audience_id,
       duration,
       (SELECT member_id FROM ids WHERE dimension = 'channel' AND name = channel_used) AS channel_id,
       conversion_rate, acquisition_cost, roi, location,
       (SELECT member_id FROM ids WHERE dimension = 'language' AND name = language) AS language_id,
       clicks, impressions, engagement_score,
       (SELECT member_id FROM ids WHERE dimension = 'customer_segment' AND name = customer_segment)
           AS customer_segment_id,
       date
FROM {{clean_campaigns}}

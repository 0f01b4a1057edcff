WITH ids AS (SELECT dimension, trim(lower(member_name), ' ') AS name, member_id FROM dimension_members),
     winners AS {{latest_valid_reports}}
SELECT *, NULL::BIGINT AS message_id FROM campaign_facts ANTI JOIN winners USING (campaign_id)
UNION ALL
SELECT campaign_id,
       (SELECT min(member_id) FROM ids WHERE dimension = 'campaign_type' AND name = campaign_type),
       (SELECT min(member_id) FROM ids WHERE dimension = 'company' AND name = company),
       (SELECT min(member_id) FROM ids WHERE dimension = 'audience' AND name = target_audience),
       duration,
       (SELECT min(member_id) FROM ids WHERE dimension = 'channel' AND name = channel_used),
       conversion_rate, acquisition_cost, roi, location,
       (SELECT min(member_id) FROM ids WHERE dimension = 'language' AND name = language),
       clicks, impressions, engagement_score,
       (SELECT min(member_id) FROM ids WHERE dimension = 'customer_segment' AND name = customer_segment),
       date, message_id
FROM winners

-- The stored facts with their month and the names of their six category ids.
SELECT facts.*, date_trunc('month', date)::DATE AS month_date,
       t.member_name AS campaign_type_name, c.member_name AS company_name, a.member_name AS audience_type,
       h.member_name AS channel_type, l.member_name AS language_type, s.member_name AS customer_segment_type
FROM campaign_facts AS facts
LEFT JOIN dimension_members AS t ON t.dimension = 'campaign_type' AND t.member_id = campaign_type_id
LEFT JOIN dimension_members AS c ON c.dimension = 'company' AND c.member_id = company_id
LEFT JOIN dimension_members AS a ON a.dimension = 'audience' AND a.member_id = audience_id
LEFT JOIN dimension_members AS h ON h.dimension = 'channel' AND h.member_id = channel_id
LEFT JOIN dimension_members AS l ON l.dimension = 'language' AND l.member_id = language_id
LEFT JOIN dimension_members AS s ON s.dimension = 'customer_segment' AND s.member_id = customer_segment_id

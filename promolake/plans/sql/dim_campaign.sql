SELECT member_id AS campaign_type_id, member_name AS campaign_type_name
FROM {{dimension_rows}} WHERE dimension = 'campaign_type'

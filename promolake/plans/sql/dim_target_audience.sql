SELECT member_id AS audience_id, member_name AS audience_type FROM {{dimension_rows}} WHERE dimension = 'audience'

SELECT member_id AS channel_id, member_name AS channel_type FROM {{dimension_rows}} WHERE dimension = 'channel'

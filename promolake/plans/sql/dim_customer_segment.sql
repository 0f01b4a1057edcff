SELECT member_id AS customer_segment_id, member_name AS customer_segment_type
FROM {{dimension_rows}} WHERE dimension = 'customer_segment'

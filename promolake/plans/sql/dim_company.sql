SELECT member_id AS company_id, member_name AS company_name FROM {{dimension_rows}} WHERE dimension = 'company'

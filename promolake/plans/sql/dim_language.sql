SELECT member_id AS language_id, member_name AS language_type FROM {{dimension_rows}} WHERE dimension = 'language'

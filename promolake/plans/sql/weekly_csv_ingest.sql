SELECT * EXCLUDE (delivered_on, line_no) FROM {{accepted_records}}

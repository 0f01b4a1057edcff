SELECT * REPLACE (
    nullif(company_name, '') AS company_name, nullif(audience_type, '') AS audience_type,
    nullif(channel_type, '') AS channel_type, nullif(language_type, '') AS language_type,
    nullif(location, '') AS location, nullif(customer_segment_type, '') AS customer_segment_type
)
FROM {{stg_fact_subs}}

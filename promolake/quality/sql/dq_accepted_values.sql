SELECT CASE dimension WHEN 'audience' THEN 'target_audience' WHEN 'channel' THEN 'channel_used' ELSE dimension END
           AS column_name,
       value AS bad_value, count(*) AS n_records
FROM {{category_values}} AS found
ANTI JOIN {{listed_members}} AS listed ON listed.dimension = found.dimension AND lower(member_name) = value
WHERE value IS NOT NULL GROUP BY ALL

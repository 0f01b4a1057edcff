WITH new_names AS (
    SELECT DISTINCT dimension, value
    FROM {{category_values}} AS found
    ANTI JOIN dimension_members AS known ON known.dimension = found.dimension AND trim(lower(member_name), ' ') = value
    WHERE is_valid AND value <> ''
)
SELECT dimension, member_id, member_name, false AS is_new FROM dimension_members
UNION ALL
SELECT dimension, coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY value), value, true
FROM new_names
LEFT JOIN (SELECT dimension, max(member_id) AS last_id FROM dimension_members GROUP BY ALL) USING (dimension)

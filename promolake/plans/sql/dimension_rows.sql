-- The rows of all six dimension tables.
SELECT DISTINCT found.dimension, member_id, coalesce(member_name, value) AS member_name
FROM {{category_values}} AS found
LEFT JOIN {{listed_members}} AS listed ON listed.dimension = found.dimension AND lower(member_name) = value
WHERE is_valid

WITH listed AS {{listed_members}}, models AS (SELECT DISTINCT dimension AS model FROM listed)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'fact' AS model, column_name, 'not_null' AS test_name, failures FROM {{not_null_failures}}
    UNION ALL
    SELECT 'fact', 'campaign_id', 'unique', count(*) FROM {{dq_unique}}
    UNION ALL
    SELECT 'fact', model || '_id', 'relationships', (SELECT count(*) FROM {{dq_relationships}} WHERE dimension = model)
    FROM models
    UNION ALL
    SELECT model, 'member_id', 'not_null',
           (SELECT count(*) FROM dimension_members WHERE dimension = model AND member_id IS NULL)
    FROM models
    UNION ALL
    SELECT model, 'member_name', 'not_null',
           (SELECT count(*) FROM dimension_members WHERE dimension = model AND member_name IS NULL)
    FROM models
    UNION ALL
    SELECT model, 'member_id', 'unique',
           (SELECT count(*) FROM (SELECT dimension FROM dimension_members GROUP BY dimension, member_id
                                  HAVING count(member_id) > 1) WHERE dimension = model)
    FROM models
    UNION ALL
    SELECT model, 'member_name', 'accepted_values',
           (SELECT count(DISTINCT member_name) FROM dimension_members ANTI JOIN listed USING (dimension, member_name)
            WHERE dimension = model)
    FROM models
)

WITH answered AS (
    SELECT *, answer = 'yes' AS agreed FROM {{call_features}} WHERE answer IN ('yes', 'no')
)
SELECT feature, feature_value,
       count(*) AS n_calls, count(*) FILTER (agreed) AS n_deposits, n_deposits / n_calls AS deposit_rate,
       deposit_rate / nullif((SELECT avg(agreed::INT) FROM answered), 0) AS lift
FROM answered GROUP BY 1, 2

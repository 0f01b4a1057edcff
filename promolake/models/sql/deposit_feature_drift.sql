WITH counts AS (
    SELECT feature, feature_value, count(answer) AS answered, count(*) - count(answer) AS planned
    FROM {{call_features}} WHERE answer IS NULL OR answer IN ('yes', 'no') GROUP BY 1, 2
), shares AS (
    SELECT *, (answered + 0.5e0) / sum(answered + 0.5e0) OVER (PARTITION BY feature) AS p,
           (planned + 0.5e0) / sum(planned + 0.5e0) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, count(*) AS n_values, sum(answered)::BIGINT AS n_answered, sum(planned)::BIGINT AS n_planned,
       coalesce(sum(planned) FILTER (answered = 0), 0)::BIGINT AS unseen_calls,
       CASE WHEN n_answered > 0 AND n_planned > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index,
       stability_index > 0.1 AS drifted
FROM shares GROUP BY feature

WITH attempts AS (
    SELECT CASE WHEN campaign > 0 THEN campaign END AS attempt_no, count(*) AS n_calls,
           count(*) FILTER (trim(lower(y), ' ') = 'yes') AS n_deposits,
           coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS talk_seconds
    FROM deposit_calls WHERE trim(lower(y), ' ') IN ('yes', 'no') GROUP BY 1
)
SELECT *, n_deposits / n_calls AS deposit_rate, talk_seconds / nullif(n_deposits, 0) AS seconds_per_deposit,
       sum(talk_seconds) OVER so_far / nullif(sum(talk_seconds) OVER (), 0) AS share_of_talk,
       sum(n_deposits) OVER so_far / nullif(sum(n_deposits) OVER (), 0) AS share_of_deposits
FROM attempts WINDOW so_far AS (ORDER BY attempt_no NULLS LAST)

-- Mutual information as H(feature) + H(answer) - H(feature, answer).
WITH shares AS (
    SELECT feature, count(*) AS n_values, sum(n_calls) AS n, list(n_calls) AS by_value,
           [sum(n_deposits), sum(n_calls - n_deposits)] AS by_answer,
           list(n_deposits) || list(n_calls - n_deposits) AS by_both
    FROM {{deposit_rate_by_feature}} GROUP BY feature
), scored AS (
    SELECT feature, n_values,
           list_sum([k / n * log2(k / n) FOR k IN list_filter(by_both, lambda k: k > 0)])
           - list_sum([k / n * log2(k / n) FOR k IN list_filter(by_value || by_answer, lambda k: k > 0)])
               AS information_bits
    FROM shares
)
SELECT *, row_number() OVER (ORDER BY round(information_bits, 9) DESC, feature)::INT AS rank_no FROM scored

-- One row per call and client feature, with the call's normalised answer.
SELECT answer, feature, coalesce(trim(lower(value), ' '), 'unknown') AS feature_value
FROM (
    SELECT trim(lower(y), ' ') AS answer,
           unnest(['job', 'marital', 'education', 'credit', 'housing', 'loan', 'contact', 'day_of_week', 'poutcome',
                   'age']) AS feature,
           unnest([job, marital, education, credit, housing, loan, contact, day_of_week, poutcome,
                   (floor(age / 10) * 10)::BIGINT::TEXT]) AS value
    FROM deposit_calls
)

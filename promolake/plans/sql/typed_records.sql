-- The landed records with cost, duration and date parsed.
SELECT * EXCLUDE (amount, day_count) REPLACE (
    CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?') THEN try_cast(amount AS DECIMAL(18, 2)) END
        AS acquisition_cost,
    CASE WHEN regexp_full_match(day_count, '[+-]?\d+') THEN try_cast(day_count AS INT) END AS duration,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS date
)
FROM (
    SELECT *, trim(regexp_replace(acquisition_cost, '[$,]', '', 'g'), ' ') AS amount,
           trim(replace(duration, ' days', ''), ' ') AS day_count
    FROM campaigns_raw
)

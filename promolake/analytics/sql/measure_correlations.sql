WITH cells AS (
    SELECT row_no, channel_id,
           unnest(['acquisition_cost', 'clicks', 'conversion_rate', 'duration', 'engagement_score',
                   'impressions', 'roi'])
               AS measure,
           unnest([acquisition_cost::DOUBLE, clicks, conversion_rate, duration, engagement_score, impressions, roi])
               AS value
    FROM (SELECT *, row_number() OVER () AS row_no FROM campaign_facts)
), pairs AS (
    SELECT a.channel_id, a.measure AS measure_a, b.measure AS measure_b,
           isfinite(a.value) AND isfinite(b.value) AS is_usable,
           if(is_usable, a.value, NULL) AS x, if(is_usable, b.value, NULL) AS y
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.measure < b.measure
)
SELECT channel_id, measure_a, measure_b, count(x) AS n_pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL

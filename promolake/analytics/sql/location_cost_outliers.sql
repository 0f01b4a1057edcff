WITH quartiles AS (
    SELECT location AS place, costs[ceil(len(costs) / 4)::INT] AS q1, costs[ceil(3 * len(costs) / 4)::INT] AS q3
    FROM (
        SELECT location, list_sort(list(acquisition_cost)) AS costs
        FROM campaign_facts WHERE acquisition_cost IS NOT NULL GROUP BY location
    )
)
SELECT campaign_id, location, acquisition_cost, q1, q3,
       CASE WHEN acquisition_cost > q3 + 3 * (q3::DECIMAL(30, 2) - q1) THEN 'high'
            WHEN acquisition_cost < q1 - 3 * (q3::DECIMAL(30, 2) - q1) THEN 'low' END AS side
FROM campaign_facts JOIN quartiles ON location IS NOT DISTINCT FROM place
WHERE side IS NOT NULL

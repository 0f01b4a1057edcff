SELECT trim(lower(location), ' ') AS location, count(*) AS approx_rows
FROM campaigns_raw WHERE location IS NOT NULL
GROUP BY 1 HAVING 100 * count(*) >= (SELECT count(location) FROM campaigns_raw)

SELECT campaign_id, count(*) AS n_records, count(DISTINCT facts) AS n_versions
FROM campaign_facts AS facts
WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1

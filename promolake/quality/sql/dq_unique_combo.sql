SELECT campaign_id, date, count(*) AS n_records FROM campaign_facts GROUP BY ALL HAVING count(*) > 1

SELECT row_number() OVER (ORDER BY campaign_id NULLS LAST, date NULLS LAST) AS row_no, campaign_id, date
FROM campaign_facts

SELECT campaign_id, company_id, roi, acquisition_cost,
       (sum(acquisition_cost) OVER (PARTITION BY company_id ORDER BY roi DESC))::DECIMAL(28, 2) AS cumulative_cost,
       5 * cumulative_cost <= 4 * sum(acquisition_cost) OVER (PARTITION BY company_id) AS funded
FROM campaign_facts WHERE acquisition_cost > 0 AND NOT isnan(roi)

SELECT location, row_number() OVER (PARTITION BY location ORDER BY best_roi DESC, campaign_id)::INT AS rank_no,
       campaign_id, best_roi
FROM (
    SELECT location, campaign_id, max(roi) AS best_roi FROM {{valid_reports}} WHERE campaign_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10

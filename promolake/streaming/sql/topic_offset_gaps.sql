SELECT partition_no, offset_no + 1 AS first_missing,
       lead(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing
FROM campaign_topic
QUALIFY n_missing > 0

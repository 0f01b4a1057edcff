SELECT delivered_on, line_no, file_name,
       try_cast(cells[1] AS BIGINT) AS campaign_id, cells[2] AS company, cells[3] AS campaign_type,
       cells[4] AS target_audience, cells[5] AS duration, cells[6] AS channel_used,
       try_cast(cells[7] AS DOUBLE) AS conversion_rate, cells[8] AS acquisition_cost,
       try_cast(cells[9] AS DOUBLE) AS roi, cells[10] AS location, cells[11] AS language,
       try_cast(cells[12] AS INT) AS clicks, try_cast(cells[13] AS INT) AS impressions,
       try_cast(cells[14] AS INT) AS engagement_score, cells[15] AS customer_segment, cells[16] AS date
FROM {{judged_lines}}
WHERE reason IS NULL

WITH delivered AS (
    SELECT delivered_on, file_name, count(*) AS n_lines,
           bool_or(lower(replace(ltrim(line_text, chr(65279)), '"', '')) <> concat_ws(',',
               'campaign_id,company,campaign_type,target_audience,duration,channel_used,conversion_rate',
               'acquisition_cost,roi,location,language,clicks,impressions,engagement_score,customer_segment,date'
           )) FILTER (line_no = 1 AND ends_with(file_name, '.csv')) AS header_differs
    FROM campaign_csv_lines GROUP BY ALL
), judged AS (
    SELECT delivered_on, file_name, count(*) AS n_judged, count(reason) AS n_faulty,
           min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line
    FROM {{judged_lines}} GROUP BY ALL
)
SELECT delivered_on, file_name, n_lines, n_lines - coalesce(n_judged, 0) AS n_skipped,
       coalesce(n_judged - n_faulty, 0) AS n_accepted, coalesce(n_faulty, 0) AS n_rejected, first_rejected_line,
       header_differs
FROM delivered LEFT JOIN judged USING (delivered_on, file_name)

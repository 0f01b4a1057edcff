WITH keys AS (
    SELECT partition_no, msg_key, count(*) AS n FROM campaign_topic WHERE msg_key IS NOT NULL GROUP BY ALL
), stray AS (
    SELECT msg_key FROM keys GROUP BY msg_key HAVING count(*) > 1
)
SELECT partition_no, count(*) AS n_records, count(DISTINCT msg_key) AS n_keys,
       max(n) / count(*) AS busiest_key_share,
       count(DISTINCT msg_key) FILTER (msg_key IN (SELECT msg_key FROM stray)) AS stray_keys
FROM campaign_topic LEFT JOIN keys USING (partition_no, msg_key)
GROUP BY partition_no

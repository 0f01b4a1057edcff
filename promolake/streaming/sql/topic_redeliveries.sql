SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS n_copies
FROM campaign_topic WHERE octet_length(msg_value) > 0
GROUP BY partition_no, msg_key, msg_value HAVING count(*) > 1

SELECT partition_no, make_timestamp(epoch_us(sent_at))::DATE AS sent_on, count(*) AS n_records,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values
FROM campaign_topic GROUP BY ALL

-- For each required fact column, the rows that lack it.
UNPIVOT (
    SELECT count(*) - count(COLUMNS(['campaign_id', 'date', 'channel_id', 'company_id', 'audience_id', 'language_id',
                                     'customer_segment_id', 'campaign_type_id']))
    FROM campaign_facts
) ON COLUMNS(*) INTO NAME column_name VALUE failures

-- Each record line with the reason for rejecting it, null if there is none.
WITH numbers AS (
    SELECT *,
           [c = '' OR regexp_full_match(c, ' *[+-]?\d+ *')
                AND try_cast(c AS BIGINT) IS NOT NULL FOR c IN cells] AS longs,
           [c = '' OR regexp_full_match(c, ' *[+-]?\d+ *')
                AND try_cast(c AS INT) IS NOT NULL FOR c IN cells] AS ints,
           [c = '' OR regexp_full_match(c, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                AND coalesce(isfinite(try_cast(c AS DOUBLE)), false) FOR c IN cells] AS doubles
    FROM {{split_lines}}
)
SELECT file_name, delivered_on, line_no, line_text, cells,
       CASE WHEN len(cells) = 16 THEN CASE
           WHEN NOT longs[1] THEN 'campaign_id'
           WHEN NOT doubles[7] THEN 'conversion_rate'
           WHEN NOT doubles[9] THEN 'roi'
           WHEN NOT ints[12] THEN 'clicks'
           WHEN NOT ints[13] THEN 'impressions'
           WHEN NOT ints[14] THEN 'engagement_score'
       END END AS bad_column,
       CASE WHEN cells IS NULL THEN 'bad_quoting'
            WHEN len(cells) <> 16 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
FROM numbers

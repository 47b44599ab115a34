-- Raw rows the feed transforms drop or reject, with the first failing check.
WITH v AS (
    SELECT 'dam' AS feed, file_key, line_no, DeliveryDate, try_strptime(DeliveryDate, '%m/%d/%Y') AS d,
        HourEnding AS hour_text, try_cast(split_part(HourEnding, ':', 1) AS INTEGER) AS h,
        DSTFlag, SettlementPoint AS node, SettlementPointPrice AS price FROM dam_raw
    UNION ALL
    SELECT 'as', file_key, line_no, DeliveryDate, try_strptime(DeliveryDate, '%m/%d/%Y'),
        HourEnding, try_cast(split_part(HourEnding, ':', 1) AS INTEGER), DSTFlag, AncillaryType, MCPC FROM as_raw
    UNION ALL
    SELECT 'rtm', file_key, line_no, DeliveryDate, try_strptime(DeliveryDate, '%m/%d/%Y'),
        CAST(DeliveryHour AS VARCHAR), DeliveryHour, DSTFlag, SettlementPointName, SettlementPointPrice FROM rtm_raw
),
r AS (
    SELECT feed, file_key, line_no, CASE
        WHEN DeliveryDate IS NULL THEN 'null_date'
        WHEN d IS NULL THEN 'bad_date'
        WHEN hour_text IS NULL THEN 'null_hour'
        WHEN h IS NULL OR h < 1 OR h > 24 THEN 'bad_hour'
        WHEN DSTFlag IS NULL THEN 'null_flag'
        WHEN DSTFlag NOT IN ('N', 'Y') THEN 'bad_flag'
        WHEN node IS NULL THEN 'null_node'
        WHEN price IS NULL THEN 'null_price'
        WHEN isnan(price) THEN 'nan_price'
    END AS reason
    FROM v
)
SELECT feed, file_key, line_no, reason, reason IN ('bad_date', 'bad_hour', 'bad_flag') AS rejected
FROM r WHERE reason IS NOT NULL

-- Published keys that all hourly DAM and RTM rows would touch.
WITH dam_all AS (
    SELECT try_strptime(DeliveryDate, '%m/%d/%Y')
            + to_hours(try_cast(split_part(HourEnding, ':', 1) AS INTEGER) - 1) AS date,
        SettlementPoint AS node, SettlementPointPrice AS dam,
        CASE DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag, file_key, line_no
    FROM dam_raw
    WHERE try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND try_cast(split_part(HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
      AND DSTFlag IN ('N', 'Y') AND SettlementPoint IS NOT NULL
      AND SettlementPointPrice IS NOT NULL AND NOT isnan(SettlementPointPrice)
),
rtm_all AS (
    SELECT SettlementPointName AS node, CASE DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        try_strptime(DeliveryDate, '%m/%d/%Y') + to_hours(DeliveryHour - 1) AS date,
        (sum(CAST(round((CASE WHEN NOT isnan(SettlementPointPrice) THEN SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(SettlementPointPrice) THEN SettlementPointPrice END)) / 1000000.0 AS rtm
    FROM rtm_raw
    WHERE SettlementPointName IS NOT NULL AND try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND DeliveryHour BETWEEN 1 AND 24 AND DSTFlag IN ('N', 'Y')
    GROUP BY ALL
    HAVING (sum(CAST(round((CASE WHEN NOT isnan(SettlementPointPrice) THEN SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(SettlementPointPrice) THEN SettlementPointPrice END)) / 1000000.0 IS NOT NULL
),
keyed AS (
    SELECT 'actuals/' || curve || '/ercot/' || node || '/' || strftime(date, '%Y') || '/' || node || '_' || curve || '_' || strftime(date, '%Y%m') || '.csv.gz' AS output_key, curve, node, date FROM (SELECT 'dam' AS curve, node, date FROM dam_all)
    UNION ALL
    SELECT 'actuals/' || curve || '/ercot/' || node || '/' || strftime(date, '%Y') || '/' || node || '_' || curve || '_' || strftime(date, '%Y%m') || '.csv.gz', curve, node, date FROM (SELECT 'rtm' AS curve, node, date FROM rtm_all)
)
SELECT output_key, curve, node, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM keyed GROUP BY ALL

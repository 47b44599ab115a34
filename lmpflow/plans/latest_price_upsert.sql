-- One day-ahead price per node and hour from the latest modified report.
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
rows AS (SELECT a.*, f.modified_at FROM dam_all a LEFT JOIN report_files f USING (file_key))
SELECT node, date, repeated_hour_flag,
    arg_max(dam, (modified_at, file_key, line_no)) AS price,
    arg_max(file_key, (modified_at, file_key, line_no)) AS source_key
FROM rows GROUP BY ALL

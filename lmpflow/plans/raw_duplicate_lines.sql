-- Report files holding lines equal in every report column to another line.
WITH lines AS (
    SELECT 'dam' AS feed, file_key, count(*) AS lines,
        count(DISTINCT (DeliveryDate, HourEnding, SettlementPoint, SettlementPointPrice, DSTFlag)) AS distinct_lines
    FROM dam_raw GROUP BY ALL
    UNION ALL
    SELECT 'as', file_key, count(*), count(DISTINCT (DeliveryDate, HourEnding, AncillaryType, MCPC, DSTFlag)) FROM as_raw GROUP BY ALL
    UNION ALL
    SELECT 'rtm', file_key, count(*),
        count(DISTINCT (DeliveryDate, DeliveryHour, DeliveryInterval, SettlementPointName, SettlementPointPrice, DSTFlag))
    FROM rtm_raw GROUP BY ALL
)
SELECT feed, file_key, lines, distinct_lines, lines - distinct_lines AS repeated FROM lines WHERE lines > distinct_lines

-- Hourly real-time means per node, flag and hour; null and NaN prices skipped.
WITH ok AS (
    SELECT
        SettlementPointName AS node,
        CASE DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        try_strptime(DeliveryDate, '%m/%d/%Y') + to_hours(DeliveryHour - 1) AS date,
        CASE WHEN NOT isnan(SettlementPointPrice) THEN SettlementPointPrice END AS price
    FROM rtm_raw
    WHERE SettlementPointName IS NOT NULL
      AND try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND DeliveryHour BETWEEN 1 AND 24
      AND DSTFlag IN ('N', 'Y')
)
SELECT node, repeated_hour_flag, (sum(CAST(round(price * 1000000) AS BIGINT)) / count(price)) / 1000000.0 AS rtm, date
FROM ok
GROUP BY node, repeated_hour_flag, date
HAVING count(price) > 0

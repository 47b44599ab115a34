-- Hourly day-ahead prices: one row per usable raw row, duplicates kept.
SELECT
    try_strptime(DeliveryDate, '%m/%d/%Y')
        + to_hours(try_cast(split_part(HourEnding, ':', 1) AS INTEGER) - 1) AS date,
    SettlementPoint AS node,
    SettlementPointPrice AS dam,
    CASE DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag
FROM dam_raw
WHERE DeliveryDate IS NOT NULL
  AND try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
  AND try_cast(split_part(HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
  AND DSTFlag IN ('N', 'Y')
  AND SettlementPoint IS NOT NULL
  AND SettlementPointPrice IS NOT NULL
  AND NOT isnan(SettlementPointPrice)

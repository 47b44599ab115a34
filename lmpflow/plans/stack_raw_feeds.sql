-- All raw report rows in one table, columns matched by name.
SELECT 'dam' AS feed, file_key, line_no, DeliveryDate, HourEnding, NULL::INTEGER AS DeliveryHour, NULL::INTEGER AS DeliveryInterval,
    SettlementPoint, NULL::VARCHAR AS SettlementPointName, NULL::VARCHAR AS AncillaryType, SettlementPointPrice, NULL::DOUBLE AS MCPC, DSTFlag
FROM dam_raw
UNION ALL
SELECT 'as', file_key, line_no, DeliveryDate, HourEnding, NULL, NULL, NULL, NULL, AncillaryType, NULL, MCPC, DSTFlag FROM as_raw
UNION ALL
SELECT 'rtm', file_key, line_no, DeliveryDate, NULL, DeliveryHour, DeliveryInterval, NULL, SettlementPointName, NULL,
    SettlementPointPrice, NULL, DSTFlag
FROM rtm_raw

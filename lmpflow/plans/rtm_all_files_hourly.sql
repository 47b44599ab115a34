-- Hourly real-time means over every file of each day.
WITH files AS (
    SELECT file_key, size_bytes, modified_at,
        CASE
            WHEN starts_with(file_key, '00012331/') THEN 'dam'
            WHEN starts_with(file_key, '00012329/') THEN 'as'
            WHEN starts_with(file_key, '00012301/') THEN 'rtm'
        END AS feed,
        CAST(CASE
            WHEN regexp_extract(file_key, '_(\d{8})_', 1) <> ''
                THEN try_strptime(regexp_extract(file_key, '_(\d{8})_', 1), '%Y%m%d')
            WHEN regexp_matches(regexp_extract(file_key, '^(?:[^.]*\.){3}([^.]*)\.', 1), '^\d{8}$')
                THEN try_strptime(regexp_extract(file_key, '^(?:[^.]*\.){3}([^.]*)\.', 1), '%Y%m%d')
        END AS DATE) + 1 AS delivery_day
    FROM report_files
),
dated AS (
    SELECT * FROM files WHERE feed IS NOT NULL AND delivery_day IS NOT NULL
),
chosen AS (
    SELECT feed, delivery_day, min(file_key) AS file_key, count(*) AS files
    FROM dated GROUP BY feed, delivery_day
)
SELECT r.SettlementPointName AS node, CASE r.DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
    (sum(CAST(round((CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END)) / 1000000.0 AS rtm,
    try_strptime(r.DeliveryDate, '%m/%d/%Y') + to_hours(r.DeliveryHour - 1) AS date
FROM rtm_raw r JOIN dated f ON f.file_key = r.file_key AND f.feed = 'rtm'
WHERE r.SettlementPointName IS NOT NULL AND try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
  AND r.DeliveryHour BETWEEN 1 AND 24 AND r.DSTFlag IN ('N', 'Y')
GROUP BY node, repeated_hour_flag, date
HAVING (sum(CAST(round((CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END)) / 1000000.0 IS NOT NULL

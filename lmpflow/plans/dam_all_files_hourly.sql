-- Distinct day-ahead hourly prices from every file of each day.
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
),
dam_all AS (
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
)
SELECT date, node, dam, repeated_hour_flag, count(DISTINCT a.file_key) AS files
FROM dam_all a JOIN dated f ON f.file_key = a.file_key AND f.feed = 'dam'
GROUP BY ALL

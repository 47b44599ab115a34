-- Real-time hours resting on fewer than four priced intervals.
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
rows AS (
    SELECT r.SettlementPointName AS node,
        try_strptime(r.DeliveryDate, '%m/%d/%Y') + to_hours(r.DeliveryHour - 1) AS date,
        CASE r.DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        r.DeliveryInterval,
        CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END AS price
    FROM rtm_raw r JOIN chosen c ON c.file_key = r.file_key AND c.feed = 'rtm'
    WHERE r.SettlementPointName IS NOT NULL AND try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND r.DeliveryHour BETWEEN 1 AND 24 AND r.DSTFlag IN ('N', 'Y')
)
SELECT node, date, repeated_hour_flag,
    count(DISTINCT DeliveryInterval) FILTER (WHERE price IS NOT NULL) AS intervals,
    count(price) AS rows, (sum(CAST(round(price * 1000000) AS BIGINT)) / count(price)) / 1000000.0 AS rtm
FROM rows GROUP BY ALL
HAVING count(price) >= 1 AND count(DISTINCT DeliveryInterval) FILTER (WHERE price IS NOT NULL) < 4

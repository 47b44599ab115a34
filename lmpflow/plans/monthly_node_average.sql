-- Monthly average of hour prices per curve and node.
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
dam_rows AS (
    SELECT c.delivery_day, r.file_key, r.line_no,
        try_strptime(r.DeliveryDate, '%m/%d/%Y')
            + to_hours(try_cast(split_part(r.HourEnding, ':', 1) AS INTEGER) - 1) AS date,
        r.SettlementPoint AS node,
        r.SettlementPointPrice AS dam,
        CASE r.DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag
    FROM dam_raw r JOIN chosen c ON c.file_key = r.file_key AND c.feed = 'dam'
    WHERE try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND try_cast(split_part(r.HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
      AND r.DSTFlag IN ('N', 'Y')
      AND r.SettlementPoint IS NOT NULL
      AND r.SettlementPointPrice IS NOT NULL
      AND NOT isnan(r.SettlementPointPrice)
),
rtm_hours AS (
    SELECT r.SettlementPointName AS node,
        CASE r.DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        try_strptime(r.DeliveryDate, '%m/%d/%Y') + to_hours(r.DeliveryHour - 1) AS date,
        (sum(CAST(round((CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END)) / 1000000.0 AS rtm
    FROM rtm_raw r JOIN chosen c ON c.file_key = r.file_key AND c.feed = 'rtm'
    WHERE r.SettlementPointName IS NOT NULL
      AND try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND r.DeliveryHour BETWEEN 1 AND 24
      AND r.DSTFlag IN ('N', 'Y')
    GROUP BY ALL
    HAVING (sum(CAST(round((CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END) * 1000000) AS BIGINT)) / count(CASE WHEN NOT isnan(r.SettlementPointPrice) THEN r.SettlementPointPrice END)) / 1000000.0 IS NOT NULL
),
curves AS (
    SELECT 'dam' AS curve, node, date, repeated_hour_flag, dam AS price FROM dam_rows
    UNION ALL SELECT 'rtm', node, date, repeated_hour_flag, rtm FROM rtm_hours
),
hourly AS (SELECT curve, node, date, repeated_hour_flag, avg(price) AS price FROM curves GROUP BY ALL)
SELECT curve, node, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    count(*) AS hours, avg(price) AS avg_price, max(price) AS max_price
FROM hourly GROUP BY ALL

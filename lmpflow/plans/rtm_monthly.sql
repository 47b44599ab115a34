-- Real-time series after merging hourly means of the chosen files into published_rows.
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
new AS (SELECT 'actuals/' || curve || '/ercot/' || node || '/' || strftime(date, '%Y') || '/' || node || '_' || curve || '_' || strftime(date, '%Y%m') || '.csv.gz' AS output_key, date, rtm AS price, repeated_hour_flag FROM (SELECT 'rtm' AS curve, * FROM rtm_hours)),
touched AS (SELECT DISTINCT output_key FROM new),
merged AS (
    SELECT output_key, date, price, repeated_hour_flag FROM published_rows WHERE output_key IN (SELECT output_key FROM touched)
    UNION
    SELECT output_key, date, price, repeated_hour_flag FROM new
)
SELECT output_key,
    CAST(row_number() OVER (PARTITION BY output_key ORDER BY date, repeated_hour_flag, price NULLS LAST) AS INTEGER) AS line_no,
    date, price, repeated_hour_flag
FROM merged

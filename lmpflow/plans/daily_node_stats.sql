-- Daily min, max and mean day-ahead price per node with priced and negative hours.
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
)
SELECT node, CAST(date AS DATE) AS day, min(dam) AS min_price, max(dam) AS max_price, avg(dam) AS mean_price,
    count(DISTINCT (date, repeated_hour_flag)) AS hours,
    count(DISTINCT (date, repeated_hour_flag)) FILTER (WHERE dam < 0) AS negative_hours
FROM dam_rows GROUP BY ALL

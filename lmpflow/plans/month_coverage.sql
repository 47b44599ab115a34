-- Calendar days and days with data per feed and month.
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
days AS (
    SELECT CAST(unnest(generate_series(DATE '2022-01-01', (SELECT max(delivery_day) FROM files), INTERVAL 1 DAY)) AS DATE) AS delivery_day
),
feeds AS (SELECT unnest(['dam', 'as', 'rtm']) AS feed),
raw_counts AS (
    SELECT 'dam' AS feed, file_key, count(*) AS n FROM dam_raw GROUP BY ALL
    UNION ALL SELECT 'as', file_key, count(*) FROM as_raw GROUP BY ALL
    UNION ALL SELECT 'rtm', file_key, count(*) FROM rtm_raw GROUP BY ALL
),
coverage AS (
    SELECT f.feed, d.delivery_day, coalesce(c.files, 0) AS files, c.file_key AS chosen_key,
        coalesce(r.n, 0) AS raw_rows, coalesce(r.n, 0) > 0 AS has_data
    FROM feeds f CROSS JOIN days d
    LEFT JOIN chosen c ON c.feed = f.feed AND c.delivery_day = d.delivery_day
    LEFT JOIN raw_counts r ON r.feed = f.feed AND r.file_key = c.file_key
)
SELECT feed, CAST(year(delivery_day) AS INTEGER) AS year, CAST(month(delivery_day) AS INTEGER) AS month,
    CAST(count(*) AS INTEGER) AS days,
    CAST(count(*) FILTER (WHERE has_data) AS INTEGER) AS days_with_data,
    count(*) = count(*) FILTER (WHERE has_data) AS complete
FROM coverage GROUP BY ALL

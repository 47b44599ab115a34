-- Rows dated another day than the delivery day of their file.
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
    SELECT 'dam' AS feed, file_key, DeliveryDate FROM dam_raw
    UNION ALL SELECT 'as', file_key, DeliveryDate FROM as_raw
    UNION ALL SELECT 'rtm', file_key, DeliveryDate FROM rtm_raw
)
SELECT r.feed, r.file_key, f.delivery_day, CAST(try_strptime(r.DeliveryDate, '%m/%d/%Y') AS DATE) AS row_day, count(*) AS rows
FROM rows r JOIN files f USING (file_key)
WHERE f.delivery_day IS NOT NULL AND try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
  AND CAST(try_strptime(r.DeliveryDate, '%m/%d/%Y') AS DATE) <> f.delivery_day
GROUP BY ALL

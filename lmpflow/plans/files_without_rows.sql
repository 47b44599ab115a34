-- Readable dated report files whose raw table has no row of them.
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
raw_keys AS (
    SELECT DISTINCT 'dam' AS feed, file_key FROM dam_raw
    UNION SELECT DISTINCT 'as', file_key FROM as_raw
    UNION SELECT DISTINCT 'rtm', file_key FROM rtm_raw
)
SELECT d.file_key, d.feed, d.delivery_day, d.size_bytes, (d.file_key = c.file_key) AS chosen
FROM dated d JOIN chosen c USING (feed, delivery_day)
WHERE (ends_with(d.file_key, '.csv') OR ends_with(d.file_key, '.zip'))
  AND NOT EXISTS (SELECT 1 FROM raw_keys k WHERE k.feed = d.feed AND k.file_key = d.file_key)

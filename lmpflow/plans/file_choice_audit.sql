-- Feed days with more than one file: the chosen key and the ignored ones.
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
SELECT feed, delivery_day,
    min(file_key) AS chosen_key,
    (ends_with(min(file_key), '.csv') OR ends_with(min(file_key), '.zip')) AS chosen_readable,
    count(*) - 1 AS ignored,
    list_sort(list(file_key))[2:] AS ignored_keys,
    max(modified_at) FILTER (WHERE file_key <> (SELECT min(d2.file_key) FROM dated d2 WHERE d2.feed = dated.feed AND d2.delivery_day = dated.delivery_day)) AS latest_modified_at
FROM dated
GROUP BY feed, delivery_day
HAVING count(*) >= 2

-- At each midnight, chosen AS files due an hour earlier and not yet published.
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
span AS (SELECT CAST(min(modified_at) AS DATE) + 1 AS first_day, CAST(max(modified_at) AS DATE) + 1 AS last_day FROM files WHERE starts_with(file_key, '00012329/')),
ticks AS (SELECT unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS tick FROM span),
due_files AS (SELECT c.file_key, f.modified_at FROM chosen c JOIN files f USING (file_key) WHERE c.feed = 'as')
SELECT CAST(t.tick AS TIMESTAMPTZ) AS tick,
    count(d.file_key) AS due,
    count(d.file_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ingest_log l WHERE l.file_key = d.file_key AND l.published_at <= CAST(t.tick AS TIMESTAMPTZ))) AS missing,
    count(d.file_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ingest_log l WHERE l.file_key = d.file_key AND l.published_at <= CAST(t.tick AS TIMESTAMPTZ))) = 0 AS fresh,
    min(d.modified_at) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ingest_log l WHERE l.file_key = d.file_key AND l.published_at <= CAST(t.tick AS TIMESTAMPTZ))) AS oldest_missing
FROM ticks t LEFT JOIN due_files d ON d.modified_at <= CAST(t.tick AS TIMESTAMPTZ) - INTERVAL 60 MINUTE
GROUP BY t.tick

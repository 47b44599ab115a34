-- Log rows for a run at the latest listing time of chosen files not yet logged.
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
params AS (SELECT max(modified_at) AS t, (SELECT coalesce(max(run_id), 0) + 1 FROM ingest_log) AS run FROM report_files),
due AS (
    SELECT c.feed, c.delivery_day, c.file_key, f.modified_at
    FROM chosen c JOIN files f USING (file_key), params
    WHERE f.modified_at <= params.t AND c.file_key NOT IN (SELECT file_key FROM ingest_log)
),
valid AS (
    SELECT file_key, count(*) AS n FROM (
        SELECT file_key FROM dam_raw
        WHERE try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL AND try_cast(split_part(HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
          AND DSTFlag IN ('N', 'Y') AND SettlementPoint IS NOT NULL AND SettlementPointPrice IS NOT NULL AND NOT isnan(SettlementPointPrice)
        UNION ALL
        SELECT file_key FROM as_raw
        WHERE try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL AND try_cast(split_part(HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
          AND DSTFlag IN ('N', 'Y') AND AncillaryType IS NOT NULL AND MCPC IS NOT NULL AND NOT isnan(MCPC)
        UNION ALL
        SELECT file_key FROM rtm_raw
        WHERE try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL AND DeliveryHour BETWEEN 1 AND 24
          AND DSTFlag IN ('N', 'Y') AND SettlementPointName IS NOT NULL AND SettlementPointPrice IS NOT NULL AND NOT isnan(SettlementPointPrice)
    ) GROUP BY file_key
)
SELECT d.feed, d.delivery_day, d.file_key, d.modified_at AS source_modified_at, params.t AS published_at,
    CAST(params.run AS BIGINT) AS run_id, coalesce(v.n, 0) AS row_count
FROM due d LEFT JOIN valid v USING (file_key), params

-- Expected clock hours versus day-ahead hours present per node and month.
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
days AS (
    SELECT CAST(unnest(generate_series((SELECT min(delivery_day) FROM dated WHERE feed = 'dam'),
        (SELECT max(delivery_day) FROM dated WHERE feed = 'dam'), INTERVAL 1 DAY)) AS DATE) AS d
),
expected AS (
    SELECT year(d) AS y, month(d) AS m,
        sum(CASE WHEN d = (make_date(year(d), 3, 8) + CAST((7 - dayofweek(make_date(year(d), 3, 8))) % 7 AS INTEGER)) THEN 23 WHEN d = (make_date(year(d), 11, 1) + CAST((7 - dayofweek(make_date(year(d), 11, 1))) % 7 AS INTEGER)) THEN 25 ELSE 24 END) AS expected_hours
    FROM days GROUP BY ALL
),
present AS (
    SELECT node, year(date) AS y, month(date) AS m, count(DISTINCT (date, repeated_hour_flag)) AS present_hours
    FROM dam_rows GROUP BY ALL
)
SELECT p.node, CAST(p.y AS INTEGER) AS year, CAST(p.m AS INTEGER) AS month,
    CAST(coalesce(e.expected_hours, 0) AS INTEGER) AS expected_hours,
    CAST(p.present_hours AS INTEGER) AS present_hours,
    CAST(coalesce(e.expected_hours, 0) - p.present_hours AS INTEGER) AS missing_hours
FROM present p LEFT JOIN expected e USING (y, m)

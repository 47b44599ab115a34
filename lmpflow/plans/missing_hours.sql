-- Expected clock hours absent from each node series between its first and last hour.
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
span AS (SELECT node, min(date) AS first_date, max(date) AS last_date FROM dam_rows GROUP BY node),
clock AS (
    SELECT node, unnest(generate_series(first_date, last_date, INTERVAL 1 HOUR)) AS date, first_date, last_date FROM span
),
slots AS (
    SELECT node, date, f AS repeated_hour_flag, first_date, last_date
    FROM clock, (SELECT unnest([0, 1]) AS f)
),
expected AS (
    SELECT s.* FROM slots s, (SELECT 1) x
    WHERE CASE WHEN repeated_hour_flag = 0
            THEN NOT (CAST(date AS DATE) = (SELECT (make_date(year(CAST(s.date AS DATE)), 3, 8) + CAST((7 - dayofweek(make_date(year(CAST(s.date AS DATE)), 3, 8))) % 7 AS INTEGER)) ) AND hour(date) = 2)
            ELSE CAST(date AS DATE) = (SELECT (make_date(year(CAST(s.date AS DATE)), 11, 1) + CAST((7 - dayofweek(make_date(year(CAST(s.date AS DATE)), 11, 1))) % 7 AS INTEGER))) AND hour(date) = 1 END
),
bounds AS (
    SELECT node,
        arg_min(repeated_hour_flag, (date, repeated_hour_flag)) AS first_flag,
        arg_max(repeated_hour_flag, (date, repeated_hour_flag)) AS last_flag
    FROM dam_rows GROUP BY node
)
SELECT e.node, e.date, e.repeated_hour_flag
FROM expected e JOIN bounds b USING (node)
WHERE (e.date > e.first_date OR e.repeated_hour_flag >= b.first_flag)
  AND (e.date < e.last_date OR e.repeated_hour_flag <= b.last_flag)
  AND NOT EXISTS (SELECT 1 FROM dam_rows r WHERE r.node = e.node AND r.date = e.date AND r.repeated_hour_flag = e.repeated_hour_flag)

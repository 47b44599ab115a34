-- Each delivery day's chosen AS file pivoted to hours complete for that file.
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
as_rows AS (
    SELECT c.delivery_day,
        try_strptime(r.DeliveryDate, '%m/%d/%Y')
            + to_hours(try_cast(split_part(r.HourEnding, ':', 1) AS INTEGER) - 1) AS date,
        CASE r.DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        r.AncillaryType AS product,
        CASE WHEN NOT isnan(r.MCPC) THEN r.MCPC END AS price
    FROM as_raw r JOIN chosen c ON c.file_key = r.file_key AND c.feed = 'as'
    WHERE try_strptime(r.DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND try_cast(split_part(r.HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
      AND r.DSTFlag IN ('N', 'Y')
      AND r.AncillaryType IS NOT NULL
),
as_hours AS (
    SELECT delivery_day, date, repeated_hour_flag,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'REGUP') / count(price) FILTER (WHERE product = 'REGUP')) / 1000000.0 AS regup,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'REGDN') / count(price) FILTER (WHERE product = 'REGDN')) / 1000000.0 AS regdown,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'RRS') / count(price) FILTER (WHERE product = 'RRS')) / 1000000.0 AS spin,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'NSPIN') / count(price) FILTER (WHERE product = 'NSPIN')) / 1000000.0 AS nonspin,
        count(DISTINCT product) FILTER (WHERE price IS NOT NULL) AS priced
    FROM as_rows GROUP BY ALL
),
as_file_products AS (
    SELECT delivery_day, count(DISTINCT product) AS products
    FROM as_rows WHERE price IS NOT NULL GROUP BY ALL
),
as_daily AS (
    SELECT h.delivery_day, h.date, h.repeated_hour_flag, h.regup, h.regdown, h.spin, h.nonspin
    FROM as_hours h JOIN as_file_products p USING (delivery_day)
    WHERE h.priced = p.products AND h.priced > 0
)
SELECT * FROM as_daily

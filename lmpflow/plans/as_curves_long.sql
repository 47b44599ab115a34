-- The hourly AS table as long rows per hub and curve.
WITH ok AS (
    SELECT
        try_strptime(DeliveryDate, '%m/%d/%Y')
            + to_hours(try_cast(split_part(HourEnding, ':', 1) AS INTEGER) - 1) AS date,
        CASE DSTFlag WHEN 'N' THEN 0 ELSE 1 END AS repeated_hour_flag,
        AncillaryType AS product,
        CASE WHEN NOT isnan(MCPC) THEN MCPC END AS price
    FROM as_raw
    WHERE try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
      AND try_cast(split_part(HourEnding, ':', 1) AS INTEGER) BETWEEN 1 AND 24
      AND DSTFlag IN ('N', 'Y')
      AND AncillaryType IS NOT NULL
),
hours AS (
    SELECT date, repeated_hour_flag,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'REGUP') / count(price) FILTER (WHERE product = 'REGUP')) / 1000000.0 AS regup,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'REGDN') / count(price) FILTER (WHERE product = 'REGDN')) / 1000000.0 AS regdown,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'RRS') / count(price) FILTER (WHERE product = 'RRS')) / 1000000.0 AS spin,
        (sum(CAST(round(price * 1000000) AS BIGINT)) FILTER (WHERE product = 'NSPIN') / count(price) FILTER (WHERE product = 'NSPIN')) / 1000000.0 AS nonspin,
        count(DISTINCT product) FILTER (WHERE price IS NOT NULL) AS priced
    FROM ok
    GROUP BY date, repeated_hour_flag
),
days AS (
    SELECT CAST(date AS DATE) AS day, count(DISTINCT product) AS products
    FROM ok
    WHERE price IS NOT NULL
    GROUP BY 1
)
, wide AS (SELECT h.date, h.repeated_hour_flag, h.regup, h.regdown, h.spin, h.nonspin
FROM hours h
JOIN days d ON d.day = CAST(h.date AS DATE)
WHERE h.priced = d.products AND h.priced > 0)
SELECT hub, curve, date, repeated_hour_flag,
    CASE curve WHEN 'regup' THEN regup WHEN 'regdown' THEN regdown WHEN 'spin' THEN spin ELSE nonspin END AS price
FROM wide,
    (SELECT unnest(['ANCSVCS_HB_NORTH', 'ANCSVCS_HB_SOUTH', 'ANCSVCS_HB_WEST', 'ANCSVCS_HB_HOUSTON', 'ANCSVCS_HB_PAN']) AS hub),
    (SELECT unnest(['regup', 'regdown', 'spin', 'nonspin']) AS curve)

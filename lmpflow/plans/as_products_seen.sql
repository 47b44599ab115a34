-- When each ancillary-service product is priced in the reports.
WITH rows AS (
    SELECT AncillaryType AS product, CAST(try_strptime(DeliveryDate, '%m/%d/%Y') AS DATE) AS day,
        MCPC IS NOT NULL AND NOT isnan(MCPC) AS priced
    FROM as_raw
    WHERE AncillaryType IS NOT NULL AND try_strptime(DeliveryDate, '%m/%d/%Y') IS NOT NULL
)
SELECT product, min(day) FILTER (WHERE priced) AS first_day, max(day) FILTER (WHERE priced) AS last_day,
    count(DISTINCT day) FILTER (WHERE priced) AS days, count(*) AS rows,
    product IN ('REGUP', 'REGDN', 'RRS', 'NSPIN') AS published
FROM rows GROUP BY product

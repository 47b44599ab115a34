-- Whole-row duplicates and revised hours per published file.
WITH per_hour AS (
    SELECT output_key, date, repeated_hour_flag, count(DISTINCT price) AS prices
    FROM published_rows GROUP BY ALL
),
counts AS (
    SELECT output_key, count(*) AS rows,
        (SELECT count(*) FROM (SELECT DISTINCT date, price, repeated_hour_flag FROM published_rows p2 WHERE p2.output_key = p.output_key)) AS distinct_rows
    FROM published_rows p GROUP BY output_key
)
SELECT c.output_key, c.rows, c.distinct_rows, c.rows - c.distinct_rows AS duplicates,
    (SELECT count(*) FROM per_hour h WHERE h.output_key = c.output_key AND h.prices > 1) AS revised_hours
FROM counts c

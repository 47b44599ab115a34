-- Curve, market, node, year, month and file name of each published key.
WITH k AS (SELECT DISTINCT output_key FROM published_rows)
SELECT output_key,
    split_part(output_key, '/', 2) AS curve,
    split_part(output_key, '/', 3) AS iso,
    split_part(output_key, '/', 4) AS node,
    try_cast(split_part(output_key, '/', 5) AS INTEGER) AS year,
    try_cast(nullif(regexp_extract(output_key, '(\d{2})\.csv\.gz$', 1), '') AS INTEGER) AS month,
    split_part(output_key, '/', -1) AS file_name,
    len(string_split(output_key, '/')) = 6
        AND split_part(output_key, '/', 1) = 'actuals'
        AND regexp_extract(output_key, '(\d{2})\.csv\.gz$', 1) <> ''
        AND split_part(output_key, '/', -1) = split_part(output_key, '/', 4) || '_' || split_part(output_key, '/', 2) || '_'
            || split_part(output_key, '/', 5) || regexp_extract(output_key, '(\d{2})\.csv\.gz$', 1) || '.csv.gz' AS well_formed
FROM k

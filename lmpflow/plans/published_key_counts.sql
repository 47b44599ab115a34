-- Rows per published key.
SELECT output_key, count(*) AS rows FROM published_rows GROUP BY output_key

-- Published rows renumbered in series order.
SELECT output_key,
    CAST(row_number() OVER (PARTITION BY output_key ORDER BY date, repeated_hour_flag, price NULLS LAST, line_no) AS INTEGER) AS line_no,
    line_no AS old_line_no, date, price, repeated_hour_flag
FROM published_rows

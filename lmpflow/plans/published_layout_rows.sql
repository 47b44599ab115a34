-- Published rows as the published files hold them.
SELECT output_key, line_no, date, price, repeated_hour_flag FROM published_rows

-- Published ancillary-service rows that not all five hubs hold.
WITH rows AS (
    SELECT split_part(output_key, '/', 2) AS curve, split_part(output_key, '/', 4) AS hub,
        CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date, repeated_hour_flag, price
    FROM published_rows
    WHERE split_part(output_key, '/', 2) IN ('regup', 'regdown', 'spin', 'nonspin')
      AND split_part(output_key, '/', 4) IN ('ANCSVCS_HB_NORTH', 'ANCSVCS_HB_SOUTH', 'ANCSVCS_HB_WEST', 'ANCSVCS_HB_HOUSTON', 'ANCSVCS_HB_PAN')
),
held AS (
    SELECT curve, year, month, date, repeated_hour_flag, price, list_sort(list(DISTINCT hub)) AS held
    FROM rows GROUP BY ALL
)
SELECT curve, year, month, date, repeated_hour_flag, price, CAST(len(held) AS BIGINT) AS hubs,
    list_filter(['ANCSVCS_HB_HOUSTON', 'ANCSVCS_HB_NORTH', 'ANCSVCS_HB_PAN', 'ANCSVCS_HB_SOUTH', 'ANCSVCS_HB_WEST'],
        lambda h: NOT list_contains(held, h)) AS missing_hubs
FROM held WHERE len(held) < 5

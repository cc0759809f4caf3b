-- uses: wide_readings
WITH banded AS (
    SELECT dt, meter_reading,
           CASE WHEN floor_count >= 20 THEN '20+ flr' WHEN floor_count >= 10 THEN '10-20 flr'
                WHEN floor_count >= 5 THEN '05-9 flr' WHEN floor_count >= 2 THEN '02-4 flr'
                WHEN floor_count = 1 THEN '01 flr' ELSE 'none' END AS floor_count,
           CASE WHEN precip_depth_1_hr >= 100 THEN '100+ mm' WHEN precip_depth_1_hr >= 20 THEN '20-99 mm'
                WHEN precip_depth_1_hr >= 1 THEN '01-19 mm' WHEN precip_depth_1_hr = 0 THEN '00 mm'
                WHEN precip_depth_1_hr = -1 THEN '-1 error' ELSE 'none' END AS precip_depth_1_hr
    FROM wide_readings
    WHERE is_clean AND ts IS NOT NULL
)
SELECT variable_name, band, dt, avg(meter_reading) AS mean_reading
FROM banded UNPIVOT (band FOR variable_name IN (floor_count, precip_depth_1_hr))
GROUP BY ALL

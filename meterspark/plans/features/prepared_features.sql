-- The wide rows of both splits with every derived feature beside its source.
-- uses: clean_combined, combine_test, public_holidays
SELECT *,
       CASE WHEN square_feet > -1 THEN ln(1 + square_feet::DOUBLE) END AS square_feet_log1p,
       CASE WHEN wind_speed >= 0 THEN sqrt(wind_speed) END AS wind_speed_sqrt,
       CASE WHEN precip_depth_1_hr IS NULL THEN 'unknown'
            WHEN precip_depth_1_hr >= 100 THEN '100+ mm'
            WHEN precip_depth_1_hr >= 20 THEN '20-99 mm'
            WHEN precip_depth_1_hr >= 1 THEN '1-19 mm'
            WHEN precip_depth_1_hr = 0 THEN '0 mm'
            WHEN precip_depth_1_hr = -1 THEN '-1 error' END AS precip_depth_1_hr_bin,
       2019 - year_built AS building_age,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dayofweek / 7) AS dayofweek_sin, cos(2 * pi() * dayofweek / 7) AS dayofweek_cos,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(radians(wind_direction)) AS wind_direction_sin,
       cos(radians(wind_direction)) AS wind_direction_cos,
       (holiday IS NOT NULL)::INTEGER AS is_holiday,
       (dayofweek >= 5)::INTEGER AS is_weekend
FROM (SELECT 'train' AS split, * FROM clean_combined
      UNION ALL BY NAME
      SELECT 'test' AS split, * FROM combine_test)
LEFT JOIN public_holidays ON holiday = ts_local::DATE

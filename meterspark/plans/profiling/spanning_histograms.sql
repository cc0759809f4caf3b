-- The histograms whose bins reach from a variable's minimum to its maximum.
-- uses: wide_readings
WITH of_readings AS (
    SELECT meter_reading,
           CASE WHEN meter_reading > -1 THEN ln(1 + meter_reading) END AS meter_reading_log1p
    FROM readings_train
), of_features AS (
    SELECT square_feet, CASE WHEN square_feet > 0 THEN ln(square_feet) END AS square_feet_log,
           floor_count, CASE WHEN floor_count > -1 THEN ln(1 + floor_count) END AS floor_count_log1p,
           2019 - year_built AS building_age, air_temperature, cloud_coverage, dew_temperature,
           precip_depth_1_hr, sea_level_pressure, wind_direction, wind_speed,
           CASE WHEN wind_speed >= 0 THEN sqrt(wind_speed) END AS wind_speed_sqrt
    FROM wide_readings
    WHERE is_clean
), all_values AS (
    FROM of_readings UNPIVOT (value FOR variable_name IN (COLUMNS(*)))
    UNION ALL
    FROM of_features UNPIVOT (value FOR variable_name IN (COLUMNS(*)))
), ranges AS (
    SELECT variable_name,
           CASE WHEN variable_name LIKE 'meter_reading%' OR variable_name LIKE 'square_feet%' THEN 50
                WHEN variable_name LIKE 'floor_count%' OR variable_name = 'wind_speed_sqrt' THEN 25
                WHEN variable_name LIKE '%temperature' THEN 12
                WHEN variable_name = 'cloud_coverage' THEN 10 ELSE 20 END AS bins,
           if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
           (max(value) + margin - low) / bins AS width
    FROM all_values
    GROUP BY variable_name
), counts AS (
    SELECT variable_name, least(floor((value - low) / width + 1e-9), bins - 1)::INTEGER AS bin,
           count(*) AS n
    FROM all_values
    JOIN ranges USING (variable_name)
    GROUP BY ALL
)
SELECT variable_name, bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM ranges)
LEFT JOIN counts USING (variable_name, bin)

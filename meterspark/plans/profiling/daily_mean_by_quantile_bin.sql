-- uses: wide_readings, bin_edges
WITH variables AS (
    SELECT dt, meter_reading, square_feet::DOUBLE AS square_feet,
           2019 - year_built::DOUBLE AS building_age, air_temperature, cloud_coverage,
           dew_temperature, sea_level_pressure, wind_direction, wind_speed
    FROM wide_readings
    WHERE is_clean AND ts IS NOT NULL
)
SELECT variable_name,
       if(value IS NULL, 'none', greatest(len([e FOR e IN edges IF e < value]) - 1, 0)::TEXT) AS bin,
       dt, avg(meter_reading) AS mean_reading
FROM (FROM variables
      UNPIVOT INCLUDE NULLS (value FOR variable_name IN (COLUMNS(* EXCLUDE (dt, meter_reading)))))
LEFT JOIN bin_edges USING (variable_name)
GROUP BY ALL

-- uses: prepared_features
SELECT row_id, square_feet, year_built, floor_count, air_temperature, cloud_coverage,
       dew_temperature, sea_level_pressure, wind_direction, wind_speed, COLUMNS('_lag_'),
       is_holiday, is_weekend, month_sin, month_cos, dayofweek_sin, dayofweek_cos, hour_sin, hour_cos
FROM prepared_features
WHERE split = 'test'

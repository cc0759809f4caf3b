-- uses: wide_readings
SELECT building_id, meter_type,
       * EXCLUDE (building_id, meter_type, meter, dt, is_clean,
                  wind_direction_lag_1, wind_direction_lag_2, wind_direction_lag_3,
                  wind_speed_lag_1, wind_speed_lag_2, wind_speed_lag_3)
FROM wide_readings

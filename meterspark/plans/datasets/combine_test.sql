-- uses: meter_types, localize_weather, site_clock_offsets
SELECT row_id, building_id, meter_type, ts, buildings.* EXCLUDE (building_id),
       weather.* EXCLUDE (site_id, ts),
       hour_offset, ts - to_hours(hour_offset) AS ts_local, month(ts_local)::INTEGER AS month,
       (isodow(ts_local) - 1)::INTEGER AS dayofweek, hour(ts_local)::INTEGER AS hour
FROM readings_test
LEFT JOIN meter_types USING (meter)
LEFT JOIN buildings USING (building_id)
LEFT JOIN (SELECT * EXCLUDE (split, hour_offset, ts_local, month, dayofweek, hour,
                             wind_direction_lag_1, wind_direction_lag_2, wind_direction_lag_3,
                             wind_speed_lag_1, wind_speed_lag_2, wind_speed_lag_3)
           FROM localize_weather WHERE split = 'test') AS weather USING (site_id, ts)
LEFT JOIN site_clock_offsets USING (site_id)

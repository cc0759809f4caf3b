-- The feature columns of both splits, in order.
-- uses: prepared_features
SELECT split, row_id, building_id, meter_type, ts, meter_reading, site_id, primary_use,
       square_feet_log1p, floor_count, air_temperature, cloud_coverage, dew_temperature,
       sea_level_pressure, wind_speed_sqrt, COLUMNS('_lag_'), precip_depth_1_hr_bin, building_age,
       COLUMNS('_(?:sin|cos)$'), is_holiday, is_weekend
FROM prepared_features

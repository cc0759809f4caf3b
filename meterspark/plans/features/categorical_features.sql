-- uses: prepared_features
SELECT meter_type, ts, building_id::TEXT AS building_id, site_id::TEXT AS site_id, primary_use,
       month::TEXT AS month, dayofweek::TEXT AS dayofweek, hour::TEXT AS hour, precip_depth_1_hr_bin
FROM prepared_features
WHERE split = 'train'

-- uses: delivered_fields
SELECT folder, file_name[9:-5] AS split, as_integer['site_id'] AS site_id,
       as_time['timestamp'] AS ts,
       as_number['air_temperature'] AS air_temperature,
       as_number['cloud_coverage'] AS cloud_coverage,
       as_number['dew_temperature'] AS dew_temperature,
       as_number['precip_depth_1_hr'] AS precip_depth_1_hr,
       as_number['sea_level_pressure'] AS sea_level_pressure,
       as_number['wind_direction'] AS wind_direction,
       as_number['wind_speed'] AS wind_speed
FROM delivered_fields
WHERE file_name IN ('weather_train.csv', 'weather_test.csv') AND site_id IS NOT NULL

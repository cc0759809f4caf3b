-- uses: delivered_fields, meter_types
SELECT folder, replace(file_name, '.csv', '') AS split,
       as_integer['row_id'] AS row_id, as_integer['building_id'] AS building_id, meter_type,
       as_time['timestamp'] AS ts, as_number['meter_reading'] AS meter_reading
FROM delivered_fields
LEFT JOIN meter_types ON meter = as_integer['meter']
WHERE file_name IN ('train.csv', 'test.csv') AND building_id IS NOT NULL

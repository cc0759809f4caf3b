-- uses: delivered_fields
SELECT table_name, folder, file_name, line
FROM delivered_fields
JOIN (VALUES ('train.csv', 'readings_train', ['building_id']),
             ('test.csv', 'readings_test', ['building_id']),
             ('building_metadata.csv', 'buildings', ['building_id', 'site_id']),
             ('weather_train.csv', 'weather_train', ['site_id']),
             ('weather_test.csv', 'weather_test', ['site_id']))
    AS files (file_name, table_name, required) USING (file_name)
WHERE len([name FOR name IN required IF as_integer[name] IS NULL]) > 0

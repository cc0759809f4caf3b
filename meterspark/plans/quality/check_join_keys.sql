WITH keyed AS (
    SELECT 'readings_train' AS table_name, building_id || '/' || meter || '/' || ts AS row_key,
           [meter_reading] AS rest, building_id NOT IN (SELECT building_id FROM buildings) AS is_orphan
    FROM readings_train
    UNION ALL
    SELECT 'readings_test', building_id || '/' || meter || '/' || ts, [],
           building_id NOT IN (SELECT building_id FROM buildings)
    FROM readings_test
    UNION ALL
    SELECT 'buildings', building_id::TEXT, [hash(buildings)::DOUBLE],
           site_id NOT IN (SELECT site_id FROM weather_train)
    FROM buildings
    UNION ALL
    SELECT 'weather_' || split, site_id || '/' || ts,
           [air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr, sea_level_pressure,
            wind_direction, wind_speed],
           site_id NOT IN (SELECT site_id FROM buildings)
    FROM (SELECT 'train' AS split, * FROM weather_train UNION ALL SELECT 'test', * FROM weather_test)
), per_key AS (
    SELECT table_name, row_key, count(*) AS n, count(DISTINCT rest) AS variants,
           count(*) FILTER (is_orphan) AS orphans
    FROM keyed
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (row_key IS NULL), 0)::BIGINT AS null_key_rows,
       count(row_key) FILTER (n > 1) AS repeated_keys,
       count(row_key) FILTER (variants > 1) AS conflicting_keys,
       coalesce(sum(orphans), 0)::BIGINT AS orphan_rows
FROM (SELECT unnest(['readings_train', 'readings_test', 'buildings', 'weather_train', 'weather_test'])
          AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name

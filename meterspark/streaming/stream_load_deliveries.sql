-- uses: rejected_lines
SELECT folder, file_name, table_name, lines - empty - coalesce(rejected, 0) AS loaded_count,
       coalesce(rejected, 0) AS rejected_count, empty AS empty_count
FROM (SELECT folder, file_name, count(*) FILTER (line_no > 1) AS lines,
             count(*) FILTER (line_no > 1 AND line = '') AS empty
      FROM csv_lines GROUP BY ALL)
JOIN (VALUES ('train.csv', 'readings'), ('test.csv', 'readings'),
             ('building_metadata.csv', 'buildings'),
             ('weather_train.csv', 'weather'), ('weather_test.csv', 'weather'))
    AS files (file_name, table_name) USING (file_name)
LEFT JOIN (SELECT folder, file_name, count(*) AS rejected FROM rejected_lines GROUP BY ALL)
    USING (folder, file_name)

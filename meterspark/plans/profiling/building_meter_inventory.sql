-- uses: marked_readings
SELECT building_id, site_id, primary_use, square_feet, year_built, floor_count,
       list_sort(list_distinct(list(meter_type))) AS meter_types, count(*) AS row_count
FROM marked_readings
LEFT JOIN buildings USING (building_id)
GROUP BY ALL

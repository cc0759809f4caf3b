-- uses: marked_readings, bin_edges
SELECT if(year_built IS NULL, 'none',
          greatest(len([e FOR e IN edges IF e < 2019 - year_built]) - 1, 0)::TEXT) AS age_bin,
       dt, avg(square_feet) AS mean_square_feet
FROM marked_readings
JOIN buildings USING (building_id)
LEFT JOIN bin_edges ON variable_name = 'building_age'
WHERE is_clean AND ts IS NOT NULL AND square_feet IS NOT NULL
GROUP BY ALL

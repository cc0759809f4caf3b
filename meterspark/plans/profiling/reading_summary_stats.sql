-- uses: marked_readings
SELECT building_id, meter_type, count(*) AS reading_count, median(meter_reading) AS median_reading,
       avg(meter_reading) AS mean_reading, max(meter_reading) AS max_reading, type_median
FROM marked_readings
JOIN (SELECT meter_type, median(meter_reading) AS type_median FROM marked_readings GROUP BY ALL)
    USING (meter_type)
WHERE meter_reading IS NOT NULL
GROUP BY ALL

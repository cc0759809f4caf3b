-- uses: marked_readings
SELECT site_id, meter_type, dt, count(meter_reading) AS reading_count,
       avg(meter_reading) AS mean_reading
FROM marked_readings
JOIN buildings USING (building_id)
WHERE is_clean AND ts IS NOT NULL AND meter_type IS NOT NULL
GROUP BY ALL

-- uses: marked_readings
SELECT meter_type, primary_use, dt, avg(meter_reading) AS mean_reading
FROM marked_readings
JOIN buildings USING (building_id)
WHERE is_clean AND ts IS NOT NULL AND meter_type IS NOT NULL AND primary_use IS NOT NULL
GROUP BY ALL

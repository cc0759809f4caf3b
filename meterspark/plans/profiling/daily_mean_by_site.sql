-- uses: marked_readings
SELECT site_id, dt, avg(meter_reading) AS mean_reading
FROM marked_readings
JOIN buildings USING (building_id)
WHERE is_clean AND ts IS NOT NULL
GROUP BY ALL

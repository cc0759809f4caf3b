-- uses: marked_readings
SELECT meter_type, dt, avg(meter_reading) AS mean_reading,
       avg(meter_reading) FILTER (is_clean) AS mean_clean_reading
FROM marked_readings
WHERE meter_type IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL

-- uses: marked_readings
SELECT site_id, dt, count(*) AS reading_count, count(*) FILTER (meter_reading = 0) / count(*) AS zero_share,
       avg(meter_reading) AS mean_reading,
       median(mean_reading) OVER (PARTITION BY site_id) AS typical_mean
FROM marked_readings
JOIN buildings USING (building_id)
WHERE is_clean AND ts IS NOT NULL AND meter_reading IS NOT NULL
GROUP BY site_id, dt
QUALIFY zero_share > 0.5 OR mean_reading < typical_mean / 10

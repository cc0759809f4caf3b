-- uses: wide_readings
SELECT segment, segment_value, dt, avg(meter_reading) AS mean_reading
FROM wide_readings UNPIVOT (segment_value FOR segment IN (hour, dayofweek, month))
WHERE is_clean
GROUP BY ALL

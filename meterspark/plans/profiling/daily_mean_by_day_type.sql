-- uses: wide_readings, public_holidays
SELECT ts_local::DATE AS local_date, (holiday IS NOT NULL)::INTEGER AS is_holiday,
       (dayofweek >= 5)::INTEGER AS is_weekend, avg(meter_reading) AS mean_reading
FROM wide_readings
LEFT JOIN public_holidays ON holiday = ts_local::DATE
WHERE is_clean AND ts_local IS NOT NULL
GROUP BY ALL

SELECT ts::DATE AS dt, avg(meter_reading) AS mean_reading,
       avg(CASE WHEN meter_reading > -1 THEN ln(1 + meter_reading) END) AS mean_log1p
FROM readings_train
WHERE ts IS NOT NULL
GROUP BY dt

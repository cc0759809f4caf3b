SELECT ts::DATE AS dt, avg(meter_reading) FILTER (building_id = 1099) AS building_mean,
       avg(meter_reading) FILTER (building_id <> 1099) AS rest_mean
FROM readings_train
WHERE meter = 2 AND ts IS NOT NULL
GROUP BY dt

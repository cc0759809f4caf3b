SELECT building_id,
       (row_number() OVER (ORDER BY round(avg(meter_reading), 6) DESC, building_id))::INTEGER AS place,
       avg(meter_reading) AS mean_reading
FROM readings_train
WHERE meter = 2 AND meter_reading IS NOT NULL
GROUP BY building_id
QUALIFY place <= 10

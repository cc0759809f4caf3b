-- The hours for which a meter has a value, with the lowest and highest one.
SELECT building_id, meter, ts, min(meter_reading) AS lowest, max(meter_reading) AS highest
FROM readings_train
WHERE meter IS NOT NULL AND meter_reading IS NOT NULL AND ts = date_trunc('hour', ts)
GROUP BY ALL

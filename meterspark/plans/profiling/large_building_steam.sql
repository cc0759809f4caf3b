SELECT building_id, ts, meter_reading AS steam_reading
FROM readings_train
JOIN buildings USING (building_id)
WHERE meter = 2 AND meter_reading IS NOT NULL AND square_feet > 332884

SELECT readings_train.*, weather_train.* EXCLUDE (ts)
FROM readings_train
JOIN buildings USING (building_id)
JOIN weather_train USING (site_id, ts)

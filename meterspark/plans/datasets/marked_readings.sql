-- The training readings with their type, their date and whether they are clean.
-- uses: meter_types
SELECT readings_train.*, meter_type, ts::DATE AS dt,
       concat(building_id, '/', meter) NOT IN ('1099/2', '1197/2', '778/1', '1021/3') AS is_clean
FROM readings_train
LEFT JOIN meter_types USING (meter)

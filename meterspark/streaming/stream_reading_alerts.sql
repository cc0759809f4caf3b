WITH quartiles AS (
    SELECT building_id, meter, quantile_cont(meter_reading, 0.25) AS q1,
           quantile_cont(meter_reading, 0.75) AS q3
    FROM readings_train
    GROUP BY ALL
)
SELECT DISTINCT update_id, building_id, meter, ts, meter_reading,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM reading_updates
JOIN quartiles USING (building_id, meter)
WHERE meter_reading < lower_fence - 1e-9 OR meter_reading > upper_fence + 1e-9

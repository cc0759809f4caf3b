WITH winners AS (
    FROM reading_updates
    WHERE meter IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY building_id, meter, ts
                               ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT building_id, meter, ts,
       if(update_id IS NULL, readings_train.meter_reading, winners.meter_reading) AS meter_reading,
       update_id
FROM readings_train
FULL JOIN winners USING (building_id, meter, ts)

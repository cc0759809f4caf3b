WITH checked AS (
    SELECT building_id,
           CASE WHEN ts IS NULL THEN 'null_time'
                WHEN ts <> date_trunc('hour', ts) THEN 'off_hour'
                WHEN meter IS NULL OR meter NOT BETWEEN 0 AND 3 THEN 'unknown_meter'
                WHEN building_id NOT IN (SELECT building_id FROM buildings) THEN 'unknown_building'
                WHEN meter_reading IS NULL THEN 'null_reading'
                WHEN meter_reading < 0 THEN 'negative_reading'
                WHEN row_number() OVER (PARTITION BY building_id, meter, ts, meter_reading) > 1
                    THEN 'repeat'
                ELSE 'valid' END AS status
    FROM readings_train
)
SELECT building_id, status, count(*) AS row_count FROM checked GROUP BY ALL

WITH hourly AS (
    SELECT building_id, meter, ts, avg(meter_reading) AS reading
    FROM readings_train
    WHERE meter IS NOT NULL AND meter_reading IS NOT NULL AND ts = date_trunc('hour', ts)
    GROUP BY ALL
)
SELECT *,
       max(reading) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
           AS reading_lag_1,
       max(reading) OVER (series RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 2 HOUR PRECEDING)
           AS reading_lag_2,
       max(reading) OVER (series RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING)
           AS reading_lag_3
FROM hourly
WINDOW series AS (PARTITION BY building_id, meter ORDER BY ts)

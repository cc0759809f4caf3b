-- uses: wide_readings
WITH lagged AS (
    SELECT building_id, meter_type, meter_reading AS y, unnest([0, 1, 2, 3]) AS lag_hours,
           unnest([air_temperature, air_temperature_lag_1, air_temperature_lag_2,
                   air_temperature_lag_3]) AS x
    FROM wide_readings
    WHERE meter_type IS NOT NULL
)
SELECT building_id, meter_type, lag_hours, count(x + y) AS pair_count,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM lagged
GROUP BY ALL

-- uses: impute_weather
WITH peaks AS (
    SELECT site_id, hour(ts)::INTEGER AS hour, avg(air_temperature) AS mean
    FROM impute_weather
    WHERE split = 'train' AND air_temperature IS NOT NULL
    GROUP BY site_id, hour
    QUALIFY mean >= max(mean) OVER (PARTITION BY site_id) - 1e-9
)
SELECT site_id, min(hour) AS hour_max_temp, min(hour) - 14 AS hour_offset
FROM peaks
GROUP BY site_id

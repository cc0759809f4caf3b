-- uses: localize_weather
WITH measured AS (FROM localize_weather WHERE split = 'train' AND air_temperature IS NOT NULL)
SELECT site_id, 'raw' AS clock, hour(ts)::INTEGER AS hour, avg(air_temperature) AS mean_air_temperature
FROM measured GROUP BY ALL
UNION ALL
SELECT site_id, 'local', hour, avg(air_temperature) FROM measured GROUP BY ALL

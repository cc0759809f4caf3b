-- uses: upsert_reading_updates
SELECT building_id, meter, ts::DATE AS dt, count(meter_reading) AS reading_count,
       avg(meter_reading) AS mean_reading
FROM upsert_reading_updates
WHERE meter IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL

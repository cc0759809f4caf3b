-- Every site and hour of each split, with the largest value reported for it.
-- uses: weather_reports
WITH hours AS (
    SELECT split,
           unnest(range(min(ts)::DATE::TIMESTAMP, max(ts)::DATE + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS ts
    FROM weather_reports
    GROUP BY split
)
SELECT split, site_id, ts, max(COLUMNS(weather_reports.* EXCLUDE (split, site_id, ts)))
FROM (SELECT DISTINCT split, site_id FROM weather_reports)
JOIN hours USING (split)
LEFT JOIN weather_reports USING (split, site_id, ts)
GROUP BY split, site_id, ts

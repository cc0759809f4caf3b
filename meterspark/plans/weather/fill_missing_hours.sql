-- uses: reported_hours
SELECT site_id, ts, reports.* EXCLUDE (site_id, ts), reports.ts IS NOT NULL AS is_observed
FROM (SELECT site_id, ts FROM reported_hours WHERE split = 'train')
LEFT JOIN weather_train AS reports USING (site_id, ts)

SELECT site_id, count(ts) AS report_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM weather_train
GROUP BY site_id

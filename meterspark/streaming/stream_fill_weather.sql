WITH reported AS (
    SELECT site_id, ts, max(COLUMNS(* EXCLUDE (site_id, ts)))
    FROM weather_train
    WHERE ts = date_trunc('hour', ts)
    GROUP BY site_id, ts
), hours AS (
    SELECT site_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM reported
    GROUP BY site_id
)
SELECT site_id, ts,
       last_value(COLUMNS(* EXCLUDE (site_id, ts)) IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts)
FROM hours
LEFT JOIN reported USING (site_id, ts)

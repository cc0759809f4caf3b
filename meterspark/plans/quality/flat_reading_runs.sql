-- uses: meter_hours
WITH flat AS (
    SELECT *, coalesce(lag(ts) OVER series <> ts - INTERVAL 1 HOUR
                       OR lag(lowest) OVER series <> lowest, true) AS starts_run
    FROM meter_hours
    WHERE lowest = highest
    WINDOW series AS (PARTITION BY building_id, meter ORDER BY ts)
), runs AS (
    SELECT *, max(ts) FILTER (starts_run) OVER (PARTITION BY building_id, meter ORDER BY ts) AS run_start
    FROM flat
)
SELECT building_id, meter, run_start, max(ts) AS run_end, count(*) AS run_hours,
       min(lowest) AS flat_value
FROM runs
GROUP BY ALL
HAVING run_hours >= 24

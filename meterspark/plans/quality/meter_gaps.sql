-- uses: meter_hours
SELECT building_id, meter, ts + INTERVAL 1 HOUR AS gap_start,
       lead(ts) OVER (PARTITION BY building_id, meter ORDER BY ts) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', ts, gap_end) AS missing_hours
FROM meter_hours
QUALIFY missing_hours > 0

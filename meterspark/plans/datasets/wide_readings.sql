-- The marked readings with their building, weather, lags and local time.
-- uses: marked_readings, localize_weather, site_clock_offsets
SELECT *, ts - to_hours(hour_offset) AS ts_local, month(ts_local)::INTEGER AS month,
       (isodow(ts_local) - 1)::INTEGER AS dayofweek, hour(ts_local)::INTEGER AS hour
FROM marked_readings
LEFT JOIN buildings USING (building_id)
LEFT JOIN (SELECT * EXCLUDE (split, hour_offset, ts_local, month, dayofweek, hour)
           FROM localize_weather WHERE split = 'train') USING (site_id, ts)
LEFT JOIN (SELECT site_id, hour_offset FROM site_clock_offsets) USING (site_id)

-- uses: impute_weather, site_clock_offsets
SELECT impute_weather.*,
       lag(COLUMNS('(.*temperature|.*pressure|wind.*)'), 1) OVER series AS '\1_lag_1',
       lag(COLUMNS('(.*temperature|.*pressure|wind.*)'), 2) OVER series AS '\1_lag_2',
       lag(COLUMNS('(.*temperature|.*pressure|wind.*)'), 3) OVER series AS '\1_lag_3',
       hour_offset, ts - to_hours(hour_offset) AS ts_local, month(ts_local)::INTEGER AS month,
       (isodow(ts_local) - 1)::INTEGER AS dayofweek, hour(ts_local)::INTEGER AS hour
FROM impute_weather
LEFT JOIN site_clock_offsets USING (site_id)
WINDOW series AS (PARTITION BY split, site_id ORDER BY ts)

-- uses: reported_hours
SELECT site_id, ts, air_temperature, dew_temperature, sea_level_pressure,
       lag(COLUMNS('(.*temperature|.*pressure)'), 1) OVER series AS '\1_lag_1',
       lag(COLUMNS('(.*temperature|.*pressure)'), 2) OVER series AS '\1_lag_2',
       lag(COLUMNS('(.*temperature|.*pressure)'), 3) OVER series AS '\1_lag_3'
FROM reported_hours
WHERE split = 'train'
WINDOW series AS (PARTITION BY site_id ORDER BY ts)

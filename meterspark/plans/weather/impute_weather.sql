-- uses: reported_hours
WITH carried AS (
    SELECT split, site_id, ts,
           last_value(COLUMNS(* EXCLUDE (split, site_id, ts)) IGNORE NULLS)
               OVER (PARTITION BY split, site_id ORDER BY ts)
    FROM reported_hours
), first_hour AS (
    SELECT split, avg(COLUMNS(* EXCLUDE (split, site_id, ts)))
    FROM (FROM reported_hours QUALIFY ts = min(ts) OVER (PARTITION BY split))
    GROUP BY split
)
SELECT split, site_id, ts,
       coalesce(carried.air_temperature, first_hour.air_temperature) AS air_temperature,
       coalesce(carried.cloud_coverage, first_hour.cloud_coverage) AS cloud_coverage,
       coalesce(carried.dew_temperature, first_hour.dew_temperature) AS dew_temperature,
       coalesce(carried.precip_depth_1_hr, first_hour.precip_depth_1_hr, 0) AS precip_depth_1_hr,
       coalesce(carried.sea_level_pressure, first_hour.sea_level_pressure) AS sea_level_pressure,
       coalesce(carried.wind_direction, first_hour.wind_direction) AS wind_direction,
       coalesce(carried.wind_speed, first_hour.wind_speed) AS wind_speed
FROM carried
JOIN first_hour USING (split)

-- For each binned variable, its quantiles 0, 1/b, ..., 1 over all wide training rows.
-- uses: wide_readings
WITH variables AS (
    SELECT square_feet::DOUBLE AS square_feet, 2019 - year_built::DOUBLE AS building_age,
           air_temperature, cloud_coverage, dew_temperature, sea_level_pressure, wind_direction,
           wind_speed
    FROM wide_readings
), sorted AS (
    SELECT variable_name, list(value ORDER BY value) AS ordered, count(*) - 1 AS top,
           CASE variable_name WHEN 'building_age' THEN 6 WHEN 'cloud_coverage' THEN 4
                WHEN 'air_temperature' THEN 10 WHEN 'dew_temperature' THEN 10 ELSE 8 END AS b
    FROM variables UNPIVOT (value FOR variable_name IN (COLUMNS(*)))
    GROUP BY variable_name
), edges AS (
    SELECT variable_name, k, ordered[k * top // b + 1] AS below,
           below + (k * top % b) / b * (coalesce(ordered[k * top // b + 2], below) - below) AS edge
    FROM (SELECT *, unnest(range(b + 1)) AS k FROM sorted)
)
SELECT variable_name, list(DISTINCT edge) AS edges, list(edge ORDER BY k)[-2] AS last_inner_edge
FROM edges
GROUP BY variable_name

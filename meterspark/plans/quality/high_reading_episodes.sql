-- uses: marked_readings
WITH days AS (
    SELECT building_id, meter_type, dt, avg(meter_reading) / any_value(square_feet) AS intensity
    FROM marked_readings JOIN buildings USING (building_id)
    WHERE meter_type IS NOT NULL AND dt IS NOT NULL AND meter_reading IS NOT NULL AND square_feet > 0
    GROUP BY ALL
), high AS (
    SELECT *, intensity / norm AS ratio
    FROM (SELECT *, median(intensity) OVER (PARTITION BY meter_type, dt) AS norm FROM days)
    WHERE norm > 0 AND ratio >= 4 - 1e-9
), marked AS (
    SELECT *, lag(dt) OVER (PARTITION BY building_id, meter_type ORDER BY dt) IS DISTINCT FROM dt - 1 AS opens
    FROM high
)
SELECT building_id, meter_type, min(dt) AS first_date, max(dt) AS last_date, count(*) AS day_count,
       max(ratio) AS peak_ratio
FROM (SELECT *, count_if(opens) OVER (PARTITION BY building_id, meter_type ORDER BY dt) AS episode
      FROM marked)
GROUP BY building_id, meter_type, episode

-- uses: marked_readings
WITH meters AS (
    SELECT building_id, meter_type, median(meter_reading) / min(square_feet) AS intensity,
           median(intensity) OVER (PARTITION BY meter_type) AS type_intensity
    FROM marked_readings
    JOIN buildings USING (building_id)
    WHERE meter_type IS NOT NULL AND meter_reading IS NOT NULL AND square_feet > 0
    GROUP BY building_id, meter_type
)
SELECT *, CASE WHEN type_intensity > 0 THEN intensity / type_intensity END AS ratio,
       coalesce(ratio >= 4, false) AS is_suspect
FROM meters

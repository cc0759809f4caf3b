-- The rows that models learn from, with their label y.
-- uses: marked_readings
SELECT building_id, meter_type, ts, meter_reading, site_id, primary_use, ln(1 + meter_reading) AS y
FROM marked_readings
LEFT JOIN buildings USING (building_id)
WHERE is_clean AND meter_type IS NOT NULL AND ts IS NOT NULL AND meter_reading >= 0

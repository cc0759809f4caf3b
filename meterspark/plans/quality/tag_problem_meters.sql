-- uses: marked_readings
SELECT building_id, meter_type, ts, meter_reading, (NOT is_clean)::INTEGER AS problem_tag
FROM marked_readings

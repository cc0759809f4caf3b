-- uses: meter_types, tag_by_rules, flat_reading_runs, high_reading_episodes
-- uses: spotty_site_days, suspect_meters
SELECT building_id, meter, ts, meter_reading, list_filter([
    if(EXISTS (FROM flat_reading_runs AS f
               WHERE f.building_id = r.building_id AND f.meter = r.meter
                 AND r.ts BETWEEN run_start AND run_end), 'flat_run', NULL),
    if(EXISTS (FROM high_reading_episodes AS e
               WHERE e.building_id = r.building_id AND e.meter_type = r.meter_type
                 AND r.ts::DATE BETWEEN first_date AND last_date), 'high_episode', NULL),
    if(concat(building_id, '/', meter) IN ('1099/2', '1197/2', '778/1', '1021/3'), 'known_fault', NULL),
    if(problem_tag = 1, 'rule', NULL),
    if(EXISTS (FROM spotty_site_days AS s
               WHERE s.site_id = r.site_id AND s.dt = r.ts::DATE), 'spotty_site', NULL),
    if(EXISTS (FROM suspect_meters AS s
               WHERE is_suspect AND s.building_id = r.building_id
                 AND s.meter_type = r.meter_type), 'suspect_meter', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM (FROM tag_by_rules LEFT JOIN meter_types USING (meter) LEFT JOIN buildings USING (building_id)) AS r

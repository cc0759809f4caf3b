-- uses: labelled_readings, meter_types
WITH test AS (
    SELECT row_id, meter_type, building_id, site_id, primary_use, prior
    FROM readings_test
    LEFT JOIN meter_types USING (meter)
    LEFT JOIN buildings USING (building_id)
    LEFT JOIN (SELECT meter_type, avg(y) AS prior FROM labelled_readings GROUP BY ALL) USING (meter_type)
)
SELECT row_id, test.meter_type,
       (coalesce(building.s, 0) + prior) / (coalesce(building.c, 0) + 1) AS building_code,
       (coalesce(site.s, 0) + prior) / (coalesce(site.c, 0) + 1) AS site_code,
       (coalesce(usage.s, 0) + prior) / (coalesce(usage.c, 0) + 1) AS use_code
FROM test
LEFT JOIN (SELECT meter_type, building_id, sum(y) AS s, count(*) AS c
           FROM labelled_readings GROUP BY ALL) AS building
       ON building.meter_type = test.meter_type AND building.building_id = test.building_id
LEFT JOIN (SELECT meter_type, site_id, sum(y) AS s, count(*) AS c
           FROM labelled_readings GROUP BY ALL) AS site
       ON site.meter_type = test.meter_type AND site.site_id IS NOT DISTINCT FROM test.site_id
LEFT JOIN (SELECT meter_type, primary_use, sum(y) AS s, count(*) AS c
           FROM labelled_readings GROUP BY ALL) AS usage
       ON usage.meter_type = test.meter_type AND usage.primary_use IS NOT DISTINCT FROM test.primary_use

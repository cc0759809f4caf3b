WITH moments AS (
    SELECT DISTINCT building_id, meter, ts, site_id
    FROM readings_train LEFT JOIN buildings USING (building_id)
), matched AS (
    SELECT m.building_id, m.meter, m.ts, min(rule_id) AS rule_id
    FROM moments AS m
    JOIN problem_rules AS r
      ON coalesce(r.site_id, r.building_id) IS NOT NULL
     AND (r.site_id IS NULL OR r.site_id = m.site_id)
     AND (r.building_id IS NULL OR r.building_id = m.building_id)
     AND (r.meter IS NULL OR r.meter = m.meter)
     AND (r.valid_from IS NULL OR m.ts >= r.valid_from)
     AND (r.valid_to IS NULL OR m.ts < r.valid_to)
    GROUP BY ALL
)
SELECT r.*, (rule_id IS NOT NULL)::INTEGER AS problem_tag, rule_id
FROM readings_train AS r
LEFT JOIN matched AS m
  ON m.building_id = r.building_id
 AND m.meter IS NOT DISTINCT FROM r.meter AND m.ts IS NOT DISTINCT FROM r.ts

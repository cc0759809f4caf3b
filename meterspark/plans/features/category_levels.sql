SELECT primary_use, (row_number() OVER (ORDER BY primary_use) - 1)::INTEGER AS level_code,
       count(*) AS building_count
FROM buildings
WHERE primary_use IS NOT NULL
GROUP BY primary_use

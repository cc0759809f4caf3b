-- The inverse of each site's correlation matrix is written out with cofactors.
WITH baselines AS (
    SELECT site_id, avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c,
           stddev(a) AS spread_a, stddev(b) AS spread_b, stddev(c) AS spread_c,
           corr(a, b) AS ab, corr(a, c) AS ac, corr(b, c) AS bc,
           1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant
    FROM (SELECT site_id, air_temperature AS a, dew_temperature AS b, sea_level_pressure AS c
          FROM weather_train)
    WHERE a + b + c IS NOT NULL
    GROUP BY site_id
    HAVING count(*) >= 4 AND min(a) < max(a) AND min(b) < max(b) AND min(c) < max(c)
       AND determinant >= 1e-9
), standardized AS (
    SELECT *, (air_temperature - mean_a) / spread_a AS a, (dew_temperature - mean_b) / spread_b AS b,
           (sea_level_pressure - mean_c) / spread_c AS c
    FROM weather_test
    JOIN baselines USING (site_id)
)
SELECT site_id, ts, air_temperature, dew_temperature, sea_level_pressure,
       (a * a * (1 - bc * bc) + b * b * (1 - ac * ac) + c * c * (1 - ab * ab)
        + 2 * a * b * (ac * bc - ab) + 2 * a * c * (ab * bc - ac) + 2 * b * c * (ab * ac - bc))
       / determinant AS score
FROM standardized
WHERE score > 16.27

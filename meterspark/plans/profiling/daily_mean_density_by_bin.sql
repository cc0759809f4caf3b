-- uses: daily_densities
SELECT variable AS variable_name, label AS bin, point_no, x, density
FROM daily_densities
WHERE kind = 'bin'

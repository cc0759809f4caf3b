-- uses: daily_densities
SELECT label AS age_bin, point_no, x, density
FROM daily_densities
WHERE kind = 'area'

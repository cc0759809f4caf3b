-- uses: daily_densities
SELECT variable AS flag, label::INTEGER AS flag_value, point_no, x, density
FROM daily_densities
WHERE kind = 'flag'

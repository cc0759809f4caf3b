-- uses: daily_densities
SELECT variable AS segment, label::INTEGER AS segment_value, point_no, x, density
FROM daily_densities
WHERE kind = 'segment'

-- The kernel densities of all daily profiles, by kind of profile, variable and group.
-- uses: daily_mean_by_segment, daily_mean_by_day_type, floor_area_by_age_bin
-- uses: daily_mean_by_quantile_bin, daily_mean_by_band
WITH daily (kind, variable, label, value) AS (
    SELECT 'segment', segment, segment_value::TEXT, mean_reading FROM daily_mean_by_segment
    UNION ALL SELECT 'bin', variable_name, bin, mean_reading FROM daily_mean_by_quantile_bin
    UNION ALL SELECT 'bin', variable_name, band, mean_reading FROM daily_mean_by_band
    UNION ALL SELECT 'flag', 'is_holiday', is_holiday::TEXT, mean_reading FROM daily_mean_by_day_type
    UNION ALL SELECT 'flag', 'is_weekend', is_weekend::TEXT, mean_reading FROM daily_mean_by_day_type
    UNION ALL SELECT 'area', 'building_age', age_bin, mean_square_feet FROM floor_area_by_age_bin
), points AS (
    SELECT kind, variable, label, stddev(value) * count(value) ** -0.2 AS h,
           min(value) - 2 * h AS low, max(value) + 2 * h AS high,
           unnest(range(100))::INTEGER AS point_no
    FROM daily
    GROUP BY kind, variable, label
    HAVING count(DISTINCT value) > 1
)
SELECT kind, variable, label, point_no, x,
       avg(exp(-0.5 * ((x - value) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, low + (high - low) * point_no / 99 AS x FROM points)
JOIN daily USING (kind, variable, label)
GROUP BY ALL

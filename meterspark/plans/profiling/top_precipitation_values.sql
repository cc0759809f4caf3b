-- uses: wide_readings
SELECT (row_number() OVER (ORDER BY count(*) DESC, precip_depth_1_hr))::INTEGER AS place,
       precip_depth_1_hr, count(*) AS row_count
FROM wide_readings
WHERE is_clean AND precip_depth_1_hr IS NOT NULL
GROUP BY precip_depth_1_hr
QUALIFY place <= 10

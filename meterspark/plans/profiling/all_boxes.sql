-- Box statistics of the overview's series and of the suspect's cohorts.
-- uses: daily_mean_by_meter
WITH steam AS (
    FROM readings_train LEFT JOIN buildings USING (building_id) WHERE meter = 2
), all_values AS (
    SELECT 'overview' AS kind, meter_type AS name, mean_reading AS value FROM daily_mean_by_meter
    UNION ALL SELECT 'overview', 'square_feet', square_feet FROM buildings
    UNION ALL SELECT 'cohort', 'building', meter_reading FROM steam WHERE building_id = 1099
    UNION ALL SELECT 'cohort', 'site_peers', meter_reading FROM steam
              WHERE site_id = 13 AND building_id <> 1099
    UNION ALL SELECT 'cohort', 'larger_buildings', meter_reading FROM steam WHERE square_feet > 332884
), quartiles AS (
    SELECT name, count(value) AS value_count, quantile_cont(value, 0.25) AS q1,
           median(value) AS median, quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM all_values
    GROUP BY name
)
SELECT kind, name, value_count, q1, median, q3,
       min(value) FILTER (value BETWEEN q1 - reach AND q3 + reach) AS whisker_low,
       max(value) FILTER (value BETWEEN q1 - reach AND q3 + reach) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN q1 - reach AND q3 + reach) AS outlier_count
FROM all_values
JOIN quartiles USING (name)
WHERE value IS NOT NULL
GROUP BY ALL

-- uses: labelled_readings, time_cutoff
WITH forecasts AS (
    SELECT meter_type, y, is_train,
           avg(y) FILTER (is_train) OVER (PARTITION BY meter_type) AS type_mean,
           avg(y) FILTER (is_train) OVER (PARTITION BY meter_type, building_id) AS building_mean
    FROM (SELECT *, ts < (FROM time_cutoff) AS is_train FROM labelled_readings)
)
SELECT meter_type, count(*) FILTER (is_train) AS train_rows,
       count(*) FILTER (NOT is_train) AS holdout_rows,
       sqrt(avg((y - type_mean) ** 2) FILTER (NOT is_train)) AS type_rmsle,
       sqrt(avg((y - coalesce(building_mean, type_mean)) ** 2) FILTER (NOT is_train)) AS building_rmsle
FROM forecasts
GROUP BY meter_type
HAVING train_rows > 0 AND holdout_rows > 0

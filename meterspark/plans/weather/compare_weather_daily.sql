-- uses: impute_weather
SELECT split AS dataset, ts::DATE AS dt, measure, avg(value) AS mean_value
FROM impute_weather
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (split, site_id, ts))))
GROUP BY ALL

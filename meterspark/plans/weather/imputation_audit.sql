-- uses: reported_hours, impute_weather
WITH reported AS (
    SELECT split, site_id, ts, measure,
           date_diff('hour', max(ts) FILTER (value IS NOT NULL)
               OVER (PARTITION BY split, site_id, measure ORDER BY ts), ts) AS age
    FROM reported_hours
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (split, site_id, ts))))
), imputed AS (
    FROM impute_weather
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (split, site_id, ts))))
)
SELECT split, site_id, measure,
       count(*) FILTER (age = 0) AS observed_hours,
       count(*) FILTER (age > 0) AS carried_hours,
       count(*) FILTER (age IS NULL AND value IS NOT NULL) AS fallback_hours,
       count(*) FILTER (value IS NULL) AS null_hours,
       coalesce(max(age), 0) AS longest_carry
FROM reported
JOIN imputed USING (split, site_id, ts, measure)
GROUP BY ALL

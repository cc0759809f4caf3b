-- The first holdout time.
WITH numbered AS (
    SELECT ts, row_number() OVER (ORDER BY ts NULLS LAST) - 1 AS position, count(*) OVER () AS n
    FROM readings_train
)
SELECT coalesce(max(ts) FILTER (position = round(0.8 * n)), max(ts)) AS cutoff FROM numbered

WITH counts AS (
    SELECT 'train' AS split, count(*) AS row_count, count(COLUMNS(*)) FROM weather_train
    UNION ALL
    SELECT 'test', count(*), count(COLUMNS(*)) FROM weather_test
)
SELECT split, column_name, row_count - filled AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_percent
FROM counts
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (split, row_count))))

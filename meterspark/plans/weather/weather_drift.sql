-- uses: weather_reports
WITH counted AS (
    SELECT site_id, measure,
           count(*) FILTER (split = 'train') OVER whole AS train_count,
           count(*) FILTER (split = 'test') OVER whole AS test_count,
           count(*) FILTER (split = 'train') OVER so_far AS train_so_far,
           count(*) FILTER (split = 'test') OVER so_far AS test_so_far
    FROM weather_reports
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (split, site_id, ts))))
    WINDOW whole AS (PARTITION BY site_id, measure),
           so_far AS (PARTITION BY site_id, measure ORDER BY value)
)
SELECT site_id, measure, train_count, test_count,
       max(abs(train_so_far / train_count - test_so_far / test_count)) AS distance
FROM counted
WHERE train_count > 0 AND test_count > 0
GROUP BY ALL

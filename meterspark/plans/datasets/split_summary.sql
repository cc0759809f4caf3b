-- uses: marked_readings, time_cutoff
SELECT if(ts < cutoff, 'train', 'holdout') AS split, cutoff,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT ts, (FROM time_cutoff) AS cutoff FROM marked_readings WHERE is_clean AND ts IS NOT NULL)
GROUP BY ALL

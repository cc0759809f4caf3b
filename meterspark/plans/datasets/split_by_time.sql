-- uses: clean_combined, time_cutoff
SELECT if(ts < (FROM time_cutoff), 'train', 'holdout') AS split, *
FROM clean_combined
WHERE ts IS NOT NULL

-- uses: all_boxes
SELECT name AS cohort, * EXCLUDE (kind, name) FROM all_boxes WHERE kind = 'cohort'

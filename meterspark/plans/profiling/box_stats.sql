-- uses: all_boxes
SELECT name AS series, * EXCLUDE (kind, name) FROM all_boxes WHERE kind = 'overview'

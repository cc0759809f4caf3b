-- The percentage is taken to hundredths in integers, with halves going to the even neighbour.
-- uses: marked_readings
WITH counts AS (
    SELECT count(*) AS row_count, count(*) FILTER (NOT is_clean) AS tagged_count,
           10000 * tagged_count // nullif(row_count, 0) AS hundredths,
           10000 * tagged_count - hundredths * row_count AS rest
    FROM marked_readings
)
SELECT row_count, tagged_count,
       (hundredths + (2 * rest + hundredths % 2 > row_count)::INTEGER) / 100 AS tagged_percent
FROM counts

-- uses: marked_readings
WITH all_values AS (
    SELECT meter_type, 'meter_reading' AS variable_name, meter_reading AS value,
           14 AS bins, -20 AS low, 500 AS high
    FROM marked_readings
    UNION ALL
    SELECT meter_type, 'meter_reading_log1p',
           CASE WHEN meter_reading > -1 THEN ln(1 + meter_reading) END, 29, 0, 18
    FROM marked_readings
), counts AS (
    SELECT meter_type, variable_name, bins, low, (high - low) / bins AS width,
           CASE WHEN value BETWEEN low AND high
                THEN least(floor((value - low) / ((high - low) / bins) + 1e-9), bins - 1) END AS hit,
           count(*) AS n
    FROM all_values
    WHERE meter_type IS NOT NULL
    GROUP BY ALL
)
SELECT meter_type, variable_name, bin, low + bin * width AS lower_edge,
       low + (bin + 1) * width AS upper_edge, sum(if(hit = bin, n, 0))::BIGINT AS row_count
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM counts)
GROUP BY ALL

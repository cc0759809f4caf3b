-- uses: labelled_readings
SELECT building_id, meter_type, ts, meter_reading,
       (coalesce(sum(y) OVER building, 0) + prior) / (count(y) OVER building + 1) AS building_code,
       (coalesce(sum(y) OVER site, 0) + prior) / (count(y) OVER site + 1) AS site_code,
       (coalesce(sum(y) OVER usage, 0) + prior) / (count(y) OVER usage + 1) AS use_code
FROM (SELECT *, epoch_us(ts) AS micros, avg(y) OVER (PARTITION BY meter_type) AS prior
      FROM labelled_readings)
WINDOW building AS (PARTITION BY meter_type, building_id ORDER BY micros
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       site AS (PARTITION BY meter_type, site_id ORDER BY micros
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       usage AS (PARTITION BY meter_type, primary_use ORDER BY micros
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

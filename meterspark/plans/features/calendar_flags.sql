-- uses: public_holidays
SELECT row_id, ts::DATE AS dt, month(ts)::INTEGER AS month, (isodow(ts) - 1)::INTEGER AS dayofweek,
       hour(ts)::INTEGER AS hour, (isodow(ts) >= 6)::INTEGER AS is_weekend,
       (holiday IS NOT NULL)::INTEGER AS is_holiday
FROM readings_test
LEFT JOIN public_holidays ON holiday = ts::DATE

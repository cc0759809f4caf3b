SELECT row_number() OVER (ORDER BY ts NULLS LAST, building_id, meter NULLS LAST,
                                   meter_reading NULLS LAST) - 1 AS row_position, *
FROM readings_train

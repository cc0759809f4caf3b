SELECT building_id, meter, ts, meter_reading, received_at, update_id
FROM reading_updates
WHERE meter IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id, meter
                           ORDER BY ts DESC, received_at DESC, update_id DESC) = 1

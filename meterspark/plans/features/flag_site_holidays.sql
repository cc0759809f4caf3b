-- uses: site_clock_offsets
WITH dated AS (
    SELECT readings_train.*, site_id, (ts - to_hours(hour_offset))::DATE AS local_date
    FROM readings_train
    LEFT JOIN buildings USING (building_id)
    LEFT JOIN site_clock_offsets USING (site_id)
)
SELECT *, (EXISTS (FROM site_holidays
                   WHERE site_id = dated.site_id AND holiday_date = local_date))::INTEGER AS is_holiday
FROM dated

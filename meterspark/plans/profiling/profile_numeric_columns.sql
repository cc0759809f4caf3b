-- uses: combine_train
WITH long AS (
    FROM (SELECT concat(building_id, '/', meter_type)
                 NOT IN ('1099/steam', '1197/steam', '778/chilledwater', '1021/hotwater') AS is_clean,
                 meter_reading,
                 COLUMNS(* EXCLUDE (building_id, site_id, meter_reading, meter_type, primary_use,
                                    ts, ts_local))::DOUBLE
          FROM combine_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_clean, meter_reading))))
), sorted AS (
    SELECT column_name, list(value ORDER BY value) AS ordered, count(*) - 1 AS top
    FROM long WHERE value IS NOT NULL GROUP BY column_name
), edges AS (
    SELECT column_name, list_sort(list_distinct([
        ordered[k * top // 8 + 1]
        + (k * top % 8) / 8 * coalesce(ordered[k * top // 8 + 2] - ordered[k * top // 8 + 1], 0)
        FOR k IN range(9)])) AS edges
    FROM sorted
), binned AS (
    SELECT *, if(value IS NULL, NULL, greatest(len([e FOR e IN edges IF e < value]) - 1, 0)) AS place
    FROM long LEFT JOIN edges USING (column_name)
    WHERE is_clean
)
SELECT column_name, coalesce(place::VARCHAR, 'none') AS bin, edges[place + 1] AS lower_edge,
       coalesce(edges[place + 2], edges[place + 1]) AS upper_edge, count(*) AS row_count,
       avg(meter_reading) AS mean_target
FROM binned
GROUP BY ALL

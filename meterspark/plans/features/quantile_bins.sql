-- uses: bin_edges
SELECT building_id, meter, ts, square_feet,
       if(square_feet IS NULL, 'none',
          greatest(len([edge FOR edge IN edges IF edge < square_feet]) - 1, 0)::TEXT) AS bin,
       if(square_feet > last_inner_edge, 'none', bin) AS bin_without_top
FROM readings_train
LEFT JOIN buildings USING (building_id)
LEFT JOIN bin_edges ON variable_name = 'square_feet'

-- uses: delivered_fields
SELECT folder, as_integer['building_id'] AS building_id, as_integer['site_id'] AS site_id,
       as_text['primary_use'] AS primary_use,
       try_cast(as_integer['square_feet'] AS INTEGER) AS square_feet,
       try_cast(as_integer['year_built'] AS INTEGER) AS year_built,
       try_cast(as_integer['floor_count'] AS INTEGER) AS floor_count
FROM delivered_fields
WHERE file_name = 'building_metadata.csv' AND building_id IS NOT NULL AND site_id IS NOT NULL

-- uses: spanning_histograms
SELECT * FROM spanning_histograms WHERE variable_name NOT LIKE 'meter_reading%'

-- uses: spanning_histograms
SELECT * FROM spanning_histograms WHERE variable_name LIKE 'meter_reading%'

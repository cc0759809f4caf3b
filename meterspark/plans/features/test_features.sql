-- uses: model_features
SELECT * EXCLUDE (split, meter_reading) FROM model_features WHERE split = 'test'

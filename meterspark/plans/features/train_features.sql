-- uses: model_features
SELECT * EXCLUDE (split, row_id) FROM model_features WHERE split = 'train'

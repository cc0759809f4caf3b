-- The raw reports of both splits.
SELECT 'train' AS split, * FROM weather_train
UNION ALL
SELECT 'test', * FROM weather_test

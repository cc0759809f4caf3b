-- The wide training table without the faulty meters.
-- uses: combine_train
SELECT * FROM combine_train
WHERE concat(building_id, '/', meter_type)
      NOT IN ('1099/steam', '1197/steam', '778/chilledwater', '1021/hotwater')

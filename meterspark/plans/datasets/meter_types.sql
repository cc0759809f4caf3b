SELECT * FROM (VALUES (0, 'electricity'), (1, 'chilledwater'), (2, 'steam'), (3, 'hotwater'))
    AS names (meter, meter_type)

-- Temperature and heat index in whole degrees Celsius, halves away from zero.
-- with: _flat_records
SELECT topic, "partition", "offset",
       round((CAST(temp AS DOUBLE) - 32) * 5 / 9) + 0.0 AS temp_c,
       round((CAST(heat_index AS DOUBLE) - 32) * 5 / 9) + 0.0 AS heat_index_c
FROM flat

-- Numeric survey columns that hold infinities, with infinity and NaN counts.
WITH cells AS (
  UNPIVOT (SELECT CAST(leaf_length AS DOUBLE) AS leaf_length, CAST(leaf_width AS DOUBLE) AS leaf_width,
                  CAST(stem_height AS DOUBLE) AS stem_height, CAST(mass AS DOUBLE) AS mass, CAST(rings AS DOUBLE) AS rings,
                  CAST(cover AS DOUBLE) AS cover, CAST(soil_ph AS DOUBLE) AS soil_ph, CAST(probe AS DOUBLE) AS probe
           FROM measurements)
  ON COLUMNS(*) INTO NAME name VALUE v
)
SELECT name, count_if(v = 'inf'::DOUBLE) AS n_pos_inf, count_if(v = '-inf'::DOUBLE) AS n_neg_inf, count_if(isnan(v)) AS n_nan
FROM cells GROUP BY name HAVING count_if(isinf(v)) > 0

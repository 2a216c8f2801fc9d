-- Numeric survey columns with missing values (null or NaN) set to the column mean.
WITH base AS (
  SELECT row_id, CAST(leaf_length AS DOUBLE) AS leaf_length, CAST(leaf_width AS DOUBLE) AS leaf_width,
         CAST(stem_height AS DOUBLE) AS stem_height, CAST(rings AS DOUBLE) AS rings,
         CAST(cover AS DOUBLE) AS cover, CAST(soil_ph AS DOUBLE) AS soil_ph, CAST(probe AS DOUBLE) AS probe
  FROM measurements
), cells AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (v FOR feature IN (leaf_length, leaf_width, stem_height, rings, cover, soil_ph, probe))
), clean AS (SELECT row_id, feature, CASE WHEN CAST(v AS VARCHAR) = 'nan' THEN NULL ELSE v END AS v FROM cells),
means AS (SELECT feature, coalesce(avg(v), 0.0) AS m FROM clean GROUP BY feature)
SELECT row_id, feature, coalesce(v, m) AS value FROM clean JOIN means USING (feature)

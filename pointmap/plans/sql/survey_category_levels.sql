-- First 30 distinct values of species, habitat, wet and site in order of appearance.
WITH cells AS (
  SELECT row_id, 'species' AS column_name, species AS level FROM measurements
  UNION ALL SELECT row_id, 'habitat', habitat FROM measurements
  UNION ALL SELECT row_id, 'wet', CASE WHEN wet THEN 'True' WHEN NOT wet THEN 'False' END FROM measurements
  UNION ALL SELECT row_id, 'site', site FROM measurements
), firsts AS (
  SELECT column_name, level, min(row_id) AS first_id FROM cells WHERE level IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_id, level) AS rank FROM firsts
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, level FROM ranked WHERE rank <= 30

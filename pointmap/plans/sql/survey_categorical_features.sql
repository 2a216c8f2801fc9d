-- Exact distinct counts of the non-numeric survey columns other than species, and the encoding choice.
WITH counts AS (
  SELECT 'site' AS name, count(DISTINCT site) AS n_distinct FROM measurements
  UNION ALL SELECT 'habitat', count(DISTINCT habitat) FROM measurements
  UNION ALL SELECT 'observer', count(DISTINCT observer) FROM measurements
  UNION ALL SELECT 'wet', count(DISTINCT wet) FROM measurements
  UNION ALL SELECT 'visited', count(DISTINCT visited) FROM measurements
)
SELECT name, n_distinct, n_distinct > 1 AND n_distinct <= 30 AS selected FROM counts

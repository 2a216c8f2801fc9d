-- Static-renderer palette slot of every stored point: label rank by first appearance, modulo 10.
WITH firsts AS (
  SELECT cache_key, label, min(point_index) AS first_index FROM cached_points GROUP BY cache_key, label
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY first_index) AS rank FROM firsts
)
SELECT p.cache_key, p.point_index, CAST((r.rank - 1) % 10 AS INTEGER) AS color_index
FROM cached_points p JOIN ranked r ON p.cache_key = r.cache_key AND p.label IS NOT DISTINCT FROM r.label

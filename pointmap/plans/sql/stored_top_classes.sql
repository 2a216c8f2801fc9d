-- The five largest label classes of every labelled stored result (null counts as 'None').
WITH labelled AS (
  SELECT p.cache_key, coalesce(p.label, 'None') AS class_name
  FROM cached_points p JOIN cached_results r USING (cache_key)
  WHERE r.label_name IS NOT NULL
), counts AS (
  SELECT cache_key, class_name, count(*) AS count FROM labelled GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY count DESC, class_name COLLATE "C") AS rank,
         count(*) OVER (PARTITION BY cache_key) AS n_classes
  FROM counts
)
SELECT cache_key, CAST(rank AS INTEGER) AS rank, class_name, count, n_classes FROM ranked WHERE rank <= 5

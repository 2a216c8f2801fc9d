-- Per stored result and axis: range over non-NaN values, point count and dimensionality.
WITH per AS (
  SELECT p.cache_key, count(*) AS n_points,
         list_min(list(x) FILTER (WHERE NOT isnan(x))) AS x_lo, list_max(list(x) FILTER (WHERE NOT isnan(x))) AS x_hi,
         list_min(list(y) FILTER (WHERE NOT isnan(y))) AS y_lo, list_max(list(y) FILTER (WHERE NOT isnan(y))) AS y_hi,
         list_min(list(z) FILTER (WHERE NOT isnan(z))) AS z_lo, list_max(list(z) FILTER (WHERE NOT isnan(z))) AS z_hi,
         bool_or(z IS NOT NULL) AS z_any
  FROM cached_points p GROUP BY p.cache_key
), dims AS (
  SELECT per.*, CAST(coalesce(r.n_components, CASE WHEN z_any THEN 3 ELSE 2 END) AS INTEGER) AS n_dims
  FROM per LEFT JOIN cached_results r USING (cache_key)
)
SELECT cache_key, 'x' AS axis, x_lo AS min_value, x_hi AS max_value, n_points, n_dims FROM dims
UNION ALL SELECT cache_key, 'y', y_lo, y_hi, n_points, n_dims FROM dims
UNION ALL SELECT cache_key, 'z', z_lo, z_hi, n_points, n_dims FROM dims WHERE n_dims = 3

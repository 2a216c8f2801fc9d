-- Five evenly spaced ticks per stored result and axis, widening nearly empty ranges by 0.5.
WITH per AS (
  SELECT cache_key,
         list_min(list(x) FILTER (WHERE NOT isnan(x))) AS x_lo, list_max(list(x) FILTER (WHERE NOT isnan(x))) AS x_hi,
         list_min(list(y) FILTER (WHERE NOT isnan(y))) AS y_lo, list_max(list(y) FILTER (WHERE NOT isnan(y))) AS y_hi,
         list_min(list(z) FILTER (WHERE NOT isnan(z))) AS z_lo, list_max(list(z) FILTER (WHERE NOT isnan(z))) AS z_hi
  FROM cached_points GROUP BY cache_key
), axes AS (
  SELECT cache_key, 'x' AS axis, x_lo AS lo0, x_hi AS hi0 FROM per
  UNION ALL SELECT cache_key, 'y', y_lo, y_hi FROM per
  UNION ALL SELECT cache_key, 'z', z_lo, z_hi FROM per
), widened AS (
  SELECT cache_key, axis,
         CASE WHEN hi0 - lo0 <= 1e-8 + 1e-5 * abs(hi0) THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN hi0 - lo0 <= 1e-8 + 1e-5 * abs(hi0) THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM axes WHERE lo0 IS NOT NULL
)
SELECT cache_key, axis, CAST(i AS INTEGER) AS tick_index, lo + i * (hi - lo) / 4.0 AS tick, lo, hi
FROM widened, range(0, 5) t(i)

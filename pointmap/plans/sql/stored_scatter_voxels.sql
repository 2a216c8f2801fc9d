-- Voxel counts per 3-D stored result on a 100 x 100 x 100 grid.
WITH pts AS (
  SELECT p.* FROM cached_points p JOIN cached_results r USING (cache_key) WHERE r.n_components = 3
), per AS (
  SELECT cache_key,
         list_min(list(x) FILTER (WHERE NOT isnan(x))) AS x0, list_max(list(x) FILTER (WHERE NOT isnan(x))) AS x1,
         list_min(list(y) FILTER (WHERE NOT isnan(y))) AS y0, list_max(list(y) FILTER (WHERE NOT isnan(y))) AS y1,
         list_min(list(z) FILTER (WHERE NOT isnan(z))) AS z0, list_max(list(z) FILTER (WHERE NOT isnan(z))) AS z1
  FROM pts GROUP BY cache_key
), lim AS (
  SELECT cache_key,
         CASE WHEN x1 - x0 <= 1e-8 + 1e-5 * abs(x1) THEN x0 - 0.5 ELSE x0 END AS xl,
         CASE WHEN x1 - x0 <= 1e-8 + 1e-5 * abs(x1) THEN x1 + 0.5 ELSE x1 END AS xh,
         CASE WHEN y1 - y0 <= 1e-8 + 1e-5 * abs(y1) THEN y0 - 0.5 ELSE y0 END AS yl,
         CASE WHEN y1 - y0 <= 1e-8 + 1e-5 * abs(y1) THEN y1 + 0.5 ELSE y1 END AS yh,
         CASE WHEN z1 - z0 <= 1e-8 + 1e-5 * abs(z1) THEN z0 - 0.5 ELSE z0 END AS zl,
         CASE WHEN z1 - z0 <= 1e-8 + 1e-5 * abs(z1) THEN z1 + 0.5 ELSE z1 END AS zh
  FROM per
)
SELECT p.cache_key,
       CAST(least(floor((p.x - xl) / (xh - xl) * 100), 99) AS INTEGER) AS ix,
       CAST(least(floor((p.y - yl) / (yh - yl) * 100), 99) AS INTEGER) AS iy,
       CAST(least(floor((p.z - zl) / (zh - zl) * 100), 99) AS INTEGER) AS iz,
       count(*) AS count
FROM pts p JOIN lim USING (cache_key)
WHERE CAST(p.x AS VARCHAR) <> 'nan' AND CAST(p.y AS VARCHAR) <> 'nan' AND p.z IS NOT NULL AND CAST(p.z AS VARCHAR) <> 'nan'
GROUP BY ALL

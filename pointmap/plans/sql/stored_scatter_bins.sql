-- Pixel counts per stored result on a 500 x 400 grid, split by label.
WITH per AS (
  SELECT cache_key,
         list_min(list(x) FILTER (WHERE NOT isnan(x))) AS x0, list_max(list(x) FILTER (WHERE NOT isnan(x))) AS x1,
         list_min(list(y) FILTER (WHERE NOT isnan(y))) AS y0, list_max(list(y) FILTER (WHERE NOT isnan(y))) AS y1
  FROM cached_points GROUP BY cache_key
), lim AS (
  SELECT cache_key,
         CASE WHEN x1 - x0 <= 1e-8 + 1e-5 * abs(x1) THEN x0 - 0.5 ELSE x0 END AS xl,
         CASE WHEN x1 - x0 <= 1e-8 + 1e-5 * abs(x1) THEN x1 + 0.5 ELSE x1 END AS xh,
         CASE WHEN y1 - y0 <= 1e-8 + 1e-5 * abs(y1) THEN y0 - 0.5 ELSE y0 END AS yl,
         CASE WHEN y1 - y0 <= 1e-8 + 1e-5 * abs(y1) THEN y1 + 0.5 ELSE y1 END AS yh
  FROM per
)
SELECT p.cache_key,
       CAST(least(floor((p.x - xl) / (xh - xl) * 500), 499) AS INTEGER) AS ix,
       CAST(least(floor((p.y - yl) / (yh - yl) * 400), 399) AS INTEGER) AS iy,
       p.label, count(*) AS count
FROM cached_points p JOIN lim USING (cache_key)
WHERE CAST(p.x AS VARCHAR) <> 'nan' AND CAST(p.y AS VARCHAR) <> 'nan'
GROUP BY ALL

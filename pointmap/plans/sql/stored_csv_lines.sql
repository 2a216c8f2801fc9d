-- CSV lines of every stored result: a header, then one line per point in point_index order.
WITH r AS (SELECT cache_key, n_components = 3 AS three, label_name FROM cached_results),
q AS (
  SELECT field, CASE WHEN field IS NULL THEN '' WHEN regexp_matches(field, '[,"\r\n]')
                     THEN '"' || replace(field, '"', '""') || '"' ELSE field END AS quoted
  FROM (SELECT DISTINCT label AS field FROM cached_points UNION SELECT DISTINCT label_name FROM cached_results)
)
SELECT r.cache_key, CAST(0 AS BIGINT) AS line_no,
       concat_ws(',', 'x', 'y', CASE WHEN three THEN 'z' END,
                 CASE WHEN label_name IS NOT NULL THEN (SELECT quoted FROM q WHERE q.field = r.label_name) END) AS line
FROM r
UNION ALL
SELECT p.cache_key, CAST(p.point_index + 1 AS BIGINT),
       concat_ws(',',
         CASE WHEN CAST(p.x AS VARCHAR) = 'nan' THEN '' ELSE CAST(p.x AS VARCHAR) END,
         CASE WHEN CAST(p.y AS VARCHAR) = 'nan' THEN '' ELSE CAST(p.y AS VARCHAR) END,
         CASE WHEN r.three THEN coalesce(CASE WHEN CAST(p.z AS VARCHAR) = 'nan' THEN '' ELSE CAST(p.z AS VARCHAR) END, '') END,
         CASE WHEN r.label_name IS NOT NULL THEN coalesce((SELECT quoted FROM q WHERE q.field = p.label), '') END)
FROM cached_points p JOIN r USING (cache_key)

-- Display summary of every stored result: sizes, classes, axis ranges and leading feature names.
WITH per AS (
  SELECT cache_key, count(*) AS n_points,
         list_min(list(x) FILTER (WHERE NOT isnan(x))) AS x_min, list_max(list(x) FILTER (WHERE NOT isnan(x))) AS x_max,
         list_min(list(y) FILTER (WHERE NOT isnan(y))) AS y_min, list_max(list(y) FILTER (WHERE NOT isnan(y))) AS y_max,
         list_min(list(z) FILTER (WHERE NOT isnan(z))) AS z_min, list_max(list(z) FILTER (WHERE NOT isnan(z))) AS z_max,
         count(DISTINCT coalesce(label, 'None')) AS n_classes
  FROM cached_points GROUP BY cache_key
), meta AS (
  SELECT cache_key,
         coalesce(CAST(json_extract(meta_json, '$.prepare_info.numeric_columns') AS VARCHAR[]), []) AS num,
         coalesce(CAST(json_extract(meta_json, '$.prepare_info.categorical_columns') AS VARCHAR[]), []) AS cat
  FROM cached_results
)
SELECT r.cache_key, r.method, CAST(r.n_components AS INTEGER) AS n_dims, coalesce(p.n_points, 0) AS n_points,
       r.n_rows_used, r.n_rows_original,
       CASE WHEN r.label_name IS NOT NULL THEN coalesce(p.n_classes, 0) END AS n_classes,
       p.x_min, p.x_max, p.y_min, p.y_max,
       CASE WHEN r.n_components = 3 THEN p.z_min END AS z_min, CASE WHEN r.n_components = 3 THEN p.z_max END AS z_max,
       CAST(len(m.num) + len(m.cat) AS INTEGER) AS n_features,
       m.num[1:5] AS first_numeric, CAST(greatest(len(m.num) - 5, 0) AS INTEGER) AS more_numeric,
       m.cat[1:5] AS first_categorical, CAST(greatest(len(m.cat) - 5, 0) AS INTEGER) AS more_categorical
FROM cached_results r LEFT JOIN per p USING (cache_key) JOIN meta m USING (cache_key)

-- 0/1 indicators of the habitat and wetness levels of every survey row.
WITH cells AS (
  SELECT row_id, 'habitat' AS col, habitat AS v FROM measurements
  UNION ALL SELECT row_id, 'wet', CASE WHEN wet THEN 'True' WHEN NOT wet THEN 'False' END FROM measurements
), levels AS (SELECT DISTINCT col, v AS level FROM cells WHERE v IS NOT NULL)
SELECT c.row_id, l.col || '_' || l.level AS feature, CASE WHEN c.v = l.level THEN 1.0 ELSE 0.0 END AS value
FROM cells c JOIN levels l USING (col)

-- Each view's newest live stored result and its point count.
WITH changes AS (SELECT DISTINCT * FROM resource_changes),
data_changes AS (
  SELECT resource_id, changed_at FROM changes
  WHERE action = 'delete' OR coalesce(upload, false) OR new_url IS DISTINCT FROM old_url
),
status AS (
  SELECT r.*,
    CASE
      WHEN r.view_id NOT IN (SELECT view_id FROM resource_views)
        OR r.resource_id NOT IN (SELECT resource_id FROM portal_resources WHERE state = 'active') THEN 'orphaned'
      WHEN EXISTS (SELECT 1 FROM data_changes c WHERE c.resource_id = r.resource_id
                   AND c.changed_at >= r.created_at AND c.changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') THEN 'invalidated'
      WHEN r.created_at + to_seconds(r.ttl_seconds) <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'expired'
      ELSE 'live'
    END AS status
  FROM cached_results r
),
best AS (
  SELECT view_id, arg_min(cache_key, (-epoch_us(created_at), cache_key)) AS cache_key
  FROM status WHERE status = 'live' GROUP BY view_id
)
SELECT b.view_id, b.cache_key, s.created_at, (SELECT count(*) FROM cached_points p WHERE p.cache_key = b.cache_key) AS n_points
FROM best b JOIN status s USING (cache_key)

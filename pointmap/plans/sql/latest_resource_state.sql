-- The catalogue with the last event of each resource applied (event-time order, ties: larger change_id last).
WITH last_ev AS (
  SELECT * FROM resource_changes
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(p.resource_id, l.resource_id) AS resource_id,
       coalesce(CASE WHEN l.action = 'update' THEN l.new_url END, p.url) AS url,
       CASE WHEN l.action = 'delete' THEN 'deleted' WHEN l.action = 'update' THEN 'active' ELSE p.state END AS state,
       l.changed_at AS last_change_at
FROM portal_resources p
FULL OUTER JOIN last_ev l ON p.resource_id = l.resource_id

-- Distinct change events with data-change and late-arrival flags.
WITH ev AS (SELECT DISTINCT * FROM resource_changes)
SELECT e.change_id, e.resource_id, e.action, e.changed_at, e.received_at,
       (e.action = 'delete' OR coalesce(e.upload, false) OR e.new_url IS DISTINCT FROM e.old_url) AS data_change,
       EXISTS (SELECT 1 FROM ev o WHERE o.received_at < e.received_at AND o.changed_at > e.changed_at) AS late
FROM ev e

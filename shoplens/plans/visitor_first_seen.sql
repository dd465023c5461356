-- First and last committed visit and visit count per visitor key.
WITH v AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
k AS (SELECT visited_at, coalesce('user:' || nullif(trim(user_id), ''), 'device:' || nullif(trim(device_id), '')) AS visitor_key FROM v)
SELECT visitor_key, min(visited_at) AS first_visit, max(visited_at) AS last_visit, count(*)::BIGINT AS visits
FROM k WHERE visitor_key IS NOT NULL GROUP BY 1

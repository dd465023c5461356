-- Unique visitors, page views, new and old visitors of [2026-03-01, 2026-04-01) with 365 days of history.
WITH v AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
k AS (SELECT visited_at, coalesce('user:' || nullif(trim(user_id), ''), 'device:' || nullif(trim(device_id), '')) AS key FROM v),
cur AS (SELECT * FROM k WHERE visited_at >= TIMESTAMP '2026-03-01' AND visited_at < TIMESTAMP '2026-04-01'),
old AS (SELECT DISTINCT key FROM k WHERE visited_at >= TIMESTAMP '2026-03-01' - INTERVAL 365 DAY AND visited_at < TIMESTAMP '2026-03-01'),
c AS (SELECT (SELECT count(DISTINCT key) FROM cur) AS uv, (SELECT count(*) FROM cur) AS pv,
             (SELECT count(DISTINCT key) FROM cur WHERE key IN (SELECT key FROM old)) AS old_visitors)
SELECT m.metric, m.value::DECIMAL(38,4) AS value, true AS available, NULL::VARCHAR AS reason
FROM c, LATERAL (VALUES ('uv', uv), ('pv', pv), ('new_visitors', uv - old_visitors), ('old_visitors', old_visitors)) m(metric, value)
